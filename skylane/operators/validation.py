"""Validation and quarantine of raw CSV export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.functions.csvtext import (
    FIELD_COUNT,
    field_at,
    is_valid_value,
    split_fields,
    strip_line_end,
    unquote,
)
from skylane.operators.joins import join_small
from skylane.schemas import RAW


def line_reasons(lines: DataFrame) -> DataFrame:
    """One row per line that is not a well-formed flight record, with the first
    reason that applies: ``blank``, ``header`` (a repeat of its file's line 1),
    ``field_count`` (not 13 fields, or 14 with an empty last one) or
    ``bad_value`` (a non-empty field that does not parse as its type). Any field
    may stand in double quotes and is judged without them.
    Line 1 of each file is the header and is never reported. Output columns:
    file_name, line_no, reason, line (unchanged)."""
    headers = (lines.where(F.col("line_no") == 1)
               .select("file_name", strip_line_end(F.col("line")).alias("header"))
               .dropDuplicates(["file_name"]))
    body = lines.where(F.col("line_no") > 1)
    body = join_small(body, headers, ["file_name"], "left")

    text = strip_line_end(F.col("line"))
    staged = body.select("file_name", "line_no", "line", "header", text.alias("_text"),
                         split_fields(text).alias("_raw"))
    raw = F.col("_raw")
    n = F.size(raw)
    bad_count = ~((n == FIELD_COUNT) | ((n == FIELD_COUNT + 1) & (field_at(raw, FIELD_COUNT) == "")))
    bad_value = F.lit(False)
    for i, f in enumerate(RAW.fields):
        v = unquote(field_at(raw, i))
        bad_value = bad_value | ((v != "") & ~is_valid_value(v, f.dataType))
    reason = (F.when(F.col("_text") == "", "blank")
              .when(F.col("header").isNotNull() & (F.col("_text") == F.col("header")), "header")
              .when(bad_count, "field_count")
              .when(bad_value, "bad_value"))
    # The reason is unpacked from a one-record ``inline`` so that the filter on
    # it stays above the parse instead of copying the parse into the filter.
    judged = F.struct(reason.alias("reason"), F.col("line").alias("line"))
    return (staged.select("file_name", "line_no", F.inline(F.array(judged)))
            .where(F.col("reason").isNotNull()))
