"""Typed fields of raw CSV export lines, as built-in expressions.

A line is split on commas; one trailing carriage return is removed first, and
double quotes around a field are removed. A field is null when it is missing,
empty, or does not parse fully as its declared type. "Parses fully" is strict:
integers are optional sign plus digits (leading zeros allowed, ``0705`` is 705),
decimals are optional sign, digits and an optional fraction, and dates are
``yyyy-MM-dd`` naming a real day. ``NA``, ``5/3/2024`` or `` 12`` are not values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylane.schemas import RAW

INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

FIELD_COUNT = len(RAW.fields)


def strip_line_end(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Comma-separated fields of a line, empty trailing fields kept."""
    return F.split(line, ",", -1)


def field_at(fields: Column, index: int) -> Column:
    """Field ``index`` (from 0), or null when the line is shorter."""
    return F.try_element_at(fields, F.lit(index + 1))


def unquote(field: Column) -> Column:
    """The field without one pair of surrounding double quotes."""
    return F.regexp_replace(field, r'^"(.*)"$', "$1")


def _whole(pattern: str) -> str:
    """``pattern`` anchored to the whole text, as capture group 1."""
    return "^(" + pattern.removeprefix("^").removesuffix("$") + ")$"


def typed_value(field: Column, data_type: T.DataType) -> Column:
    """The field as ``data_type``, or null when it is missing, empty or does not
    parse fully. Every expression reads ``field`` once: when the optimizer
    moves a filter on the typed value below the projections, nothing is
    copied more than once."""
    if isinstance(data_type, T.StringType):
        return F.nullif(field, F.lit(""))
    if isinstance(data_type, T.DateType):
        return F.try_to_date(F.regexp_extract(field, _whole(DATE_PATTERN), 1), "yyyy-MM-dd")
    pattern = INT_PATTERN if isinstance(data_type, T.IntegerType) else DECIMAL_PATTERN
    return F.regexp_extract(field, _whole(pattern), 1).try_cast(data_type)


def is_valid_value(field: Column, data_type: T.DataType) -> Column:
    """True when a non-empty field parses fully as ``data_type``."""
    if isinstance(data_type, T.StringType):
        return F.lit(True)
    return typed_value(field, data_type).isNotNull()


def raw_fields(line: Column) -> Column:
    """The line's comma-separated fields (trailing carriage return removed)."""
    return split_fields(strip_line_end(line))


def field_texts(fields: Column, count: int = FIELD_COUNT) -> list[Column]:
    """The first ``count`` fields of a split line, each without surrounding
    quotes; null when the line is shorter. Named ``_f0``, ``_f1``..."""
    return [unquote(field_at(fields, i)).alias(f"_f{i}") for i in range(count)]


def raw_columns(texts: list[Column]) -> list[Column]:
    """The 13 typed Raw columns from the unquoted field texts, by position."""
    return [typed_value(t, f.dataType).alias(f.name) for t, f in zip(texts, RAW.fields)]
