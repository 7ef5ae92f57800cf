"""Delay percentiles per route from stored summaries that can be merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a summary. The rank of a percentile is off by less than half a percent of the flights.
SIZE = 800
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_summaries(flights: DataFrame) -> DataFrame:
    """One row per route and month: the number of ``flights`` and a quantile ``summary`` of their
    departure delays (a KLL sketch), whose size hardly depends on their number."""
    return flights.groupBy("origin", "dest", F.substring("fldate", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("flights"), F.kll_sketch_agg_double("depdelay", F.lit(SIZE)).alias("summary"))


def percentiles_by_period(summaries: DataFrame) -> DataFrame:
    """Flights and delay percentiles per route for every month and year, from monthly summaries alone."""
    periods = summaries.withColumn("period", F.explode(F.array("month", F.substring("month", 1, 4))))
    merged = periods.groupBy("origin", "dest", "period").agg(
        F.sum("flights").alias("flights"), F.kll_merge_agg_double("summary", F.lit(SIZE)).alias("summary"))
    quantiles = [F.kll_sketch_get_quantile_double("summary", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select("origin", "dest", "period", "flights", *quantiles)
