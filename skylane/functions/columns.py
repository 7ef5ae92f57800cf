"""Scalar column expressions of the on-time data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylane.defaults import DELAY_THRESHOLD


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def departure_hour(hhmm: str | Column) -> Column:
    """Hour of an HHMM clock time, rounded half up: 1249 gives 12, 1250 gives 13
    and 2350 gives 24. The input is a clock number, not minutes; null stays null."""
    return F.round(_col(hhmm) / F.lit(100.0), 0).cast(T.IntegerType())


def flight_id(carrier, fl_date, origin, dest, fl_num) -> Column:
    """Record key ``carrier_yyyy-MM-dd_origin_dest_number``.

    Each part is used as stored; a null part is written ``null`` and keeps its
    separator. Keys are not unique: equal flights give equal keys."""
    date = _col(fl_date)
    parts = [
        _col(carrier),
        F.date_format(date, "yyyy-MM-dd"),
        _col(origin),
        _col(dest),
        _col(fl_num).cast(T.StringType()),
    ]
    return F.concat_ws("_", *[F.coalesce(p, F.lit("null")) for p in parts])


def lowercase(text: str | Column) -> Column:
    """Unicode lower case of a text column; null stays null."""
    return F.lower(_col(text))


def delay_class(depdelay: str | Column, threshold: float = DELAY_THRESHOLD) -> Column:
    """Delay bucket with splits 0, ``threshold`` and infinity.

    0.0 for a delay in [0, threshold), 1.0 for threshold or more (infinity
    included) and null for a null delay. A negative or NaN delay has no bucket
    and raises an error, as the model's labeller does."""
    d = _col(depdelay)
    return (
        F.when(d.isNull(), F.lit(None).cast(T.DoubleType()))
        .when(F.isnan(d) | (d < 0),
              F.raise_error(F.concat(F.lit("delay outside the buckets [0, inf]: "),
                                     d.cast(T.StringType()))).cast(T.DoubleType()))
        .when(d < F.lit(threshold), F.lit(0.0))
        .otherwise(F.lit(1.0))
    )


def is_complete(df: DataFrame) -> Column:
    """True when no column of the row is null and no floating column is NaN."""
    checks = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        checks.append(c.isNotNull())
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            checks.append(~F.isnan(c))
    return reduce(lambda a, b: a & b, checks, F.lit(True))
