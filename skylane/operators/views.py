"""Session views: name a table, optionally cache it, query it in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_over_view(df: DataFrame, name: str, sql: str, cache: bool = False) -> DataFrame:
    """Register ``df`` as temporary view ``name`` (replacing an earlier one),
    cache it in memory when asked, and answer ``sql`` against it. The cache is
    filled by the first action and kept until ``uncache_view``."""
    spark = df.sparkSession
    df.createOrReplaceTempView(name)
    if cache:
        spark.catalog.cacheTable(name)
    return spark.sql(sql)


def uncache_view(df: DataFrame, name: str) -> None:
    """Release the cache of view ``name``."""
    df.sparkSession.catalog.uncacheTable(name)
