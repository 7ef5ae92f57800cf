"""Spells in which an airport keeps sending flights off late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.defaults import DELAY_THRESHOLD
from skylane.schemas import RAW, names


def delay_episodes(raw: DataFrame, longest_gap: int = 60) -> DataFrame:
    """``first_dep``, ``last_dep``, ``flights`` and ``max_delay`` of each unbroken spell of late
    departures per ``origin``: two belong together if at most ``longest_gap`` minutes lie between.

    Repeated rows count once. Departures are added up by minute before the spells are formed, so
    an airport brings at most a row for each minute to the task that forms its spells."""
    late = raw.select(names(RAW)).where(
        F.col("crs_dep_time").isNotNull() & (F.col("dep_delay_new") >= DELAY_THRESHOLD) & ~F.isnan("dep_delay_new")).distinct()
    at = F.expr("CAST(fl_date AS timestamp_ntz) + make_dt_interval(0, crs_dep_time DIV 100, crs_dep_time % 100)")
    minutes = late.groupBy("origin", at.alias("at")).agg(F.count(F.lit(1)).alias("flights"), F.max("dep_delay_new").alias("max_delay"))
    # A session ends before its gap is over, and times are whole minutes.
    spell = F.session_window("at", f"{longest_gap * 60 + 1} seconds")
    return minutes.groupBy("origin", spell).agg(
        F.min("at").alias("first_dep"), F.max("at").alias("last_dep"), F.sum("flights").alias("flights"),
        F.max("max_delay").alias("max_delay")).drop("session_window")
