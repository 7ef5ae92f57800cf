"""Delay and prediction reports: grouped counts and averages, sorted.

Every report is one hash aggregation (partial aggregation before the shuffle,
final after it) over few distinct keys, then a global sort of the small result.
Groups with no rows are absent, never zero. ``count(col)`` skips nulls and
``count(*)`` does not; each report says which it uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylane.defaults import DELAY_THRESHOLD
from skylane.functions.columns import delay_class


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by(df: DataFrame, keys: str | Sequence[str], counted: str | None = None,
             alias: str = "n") -> DataFrame:
    """Rows per group of ``keys``, sorted by the keys ascending (nulls first).

    With ``counted`` only rows where that column is non-null count, so a group
    whose value is null shows 0; without it every row counts."""
    keys = _keys(keys)
    measure = F.count(F.col(counted)) if counted else F.count(F.lit(1))
    return df.groupBy(*keys).agg(measure.alias(alias)).orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def with_delay_class(df: DataFrame, out: str = "delayed", depdelay: str = "depdelay",
                     threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Adds the delay bucket: 0.0 below ``threshold``, 1.0 from it on."""
    return df.withColumn(out, delay_class(F.col(depdelay), threshold))


def bucketize_delay(flights: DataFrame, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Each flight's delay class next to its key and delay."""
    return flights.select("_id", "depdelay", delay_class(F.col("depdelay"), threshold).alias("delayed"))


def avg_delay_by_dow(flights: DataFrame) -> DataFrame:
    """Mean departure delay per day of week, highest first (ties by day).
    On-time zeros count; null delays are skipped."""
    return (flights.groupBy("dofW").agg(F.avg("depdelay").alias("avgdelay"))
            .orderBy(F.col("avgdelay").desc_nulls_last(), F.col("dofW").asc()))


def long_delays_by_origin(flights: DataFrame, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Departures strictly more than ``threshold`` minutes late per origin,
    most first, ties by origin. Unlike the delay class, exactly 40 is not counted."""
    return (flights.where((F.col("depdelay") > F.lit(threshold)) & ~F.isnan("depdelay"))
            .groupBy("origin").agg(F.count("depdelay").alias("n"))
            .orderBy(F.col("n").desc(), F.col("origin").asc_nulls_first()))


def top_long_delay_origins(raw: DataFrame, k: int = 20,
                           threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """The ``k`` origins of raw rows with the most departures strictly more than
    ``threshold`` minutes late, ranked 1..k (ties by origin, null last).

    The cut is the report's purpose. Spark plans ``orderBy().limit()`` as a
    per-partition top-k merged on one task, so only ``k`` rows per partition
    move; the rank is numbered on those ``k`` rows."""
    d = F.col("dep_delay_new")
    counts = (raw.where(d.isNotNull() & ~F.isnan(d) & (d > F.lit(threshold)))
              .groupBy("origin").agg(F.count(F.lit(1)).alias("n")))
    order = [F.col("n").desc(), F.col("origin").asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()))
            .select("rank", "origin", "n").orderBy("rank"))


def class_balance(flights: DataFrame, cls: str = "delayed") -> DataFrame:
    """Rows per delay class (the null class included), every row counted."""
    if cls not in flights.columns:
        flights = with_delay_class(flights, cls)
    return count_by(flights, cls)


def delay_status_by_origin(flights: DataFrame) -> DataFrame:
    """Flights per origin and delay class, both classes, counting non-null classes."""
    return count_by(with_delay_class(flights), ["origin", "delayed"], counted="delayed")


def delayed_by(flights: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Delayed flights (class 1.0) per group of ``keys``, ordered by the keys.
    The delay itself is filtered, which reaches the scan of the files."""
    keys = _keys(keys)
    delayed = filter_delayed(flights).withColumn("delayed", F.lit(1.0))
    return count_by(delayed, [*keys, "delayed"], counted="delayed").select(*keys, "delayed", "n")


def delay_rate_by(flights: DataFrame, keys: str | Sequence[str],
                  threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Flights, delayed flights (``threshold`` minutes or more) and their share
    per group of ``keys``, in one aggregation; ordered by the keys. Flights
    with an unknown delay count in ``n`` but not in the share's numerator."""
    keys = _keys(keys)
    d = F.col("depdelay")
    return (flights.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.count_if((d >= F.lit(threshold)) & ~F.isnan(d)).alias("n_delayed"))
            .withColumn("delay_rate", F.try_divide(F.col("n_delayed").cast("double"),
                                                   F.col("n").cast("double")))
            .orderBy(*[F.col(k).asc_nulls_first() for k in keys]))


def filter_delayed(flights: DataFrame, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Flights in the delayed class, all columns kept; null and NaN delays dropped."""
    return flights.where((F.col("depdelay") >= F.lit(threshold)) & ~F.isnan("depdelay"))


def predicted_by(scored: DataFrame, keys: str | Sequence[str],
                 prediction: str = "prediction") -> DataFrame:
    """Scored rows per group of ``keys`` and predicted class, both classes,
    counting rows with a non-null prediction; ordered by keys then class."""
    keys = _keys(keys)
    return count_by(scored, [*keys, prediction], counted=prediction)


def sort_report(df: DataFrame, keys: str | Sequence[str], descending: bool = False) -> DataFrame:
    """Global sort on ``keys`` (ascending, nulls first; or descending, nulls
    last), ties broken on the remaining columns ascending, so the order is total."""
    keys = _keys(keys)
    first = [F.col(k).desc_nulls_last() if descending else F.col(k).asc_nulls_first() for k in keys]
    rest = [F.col(f"`{c}`").asc_nulls_first() for c in df.columns if c not in keys]
    return df.orderBy(*first, *rest)


def preview_rows(df: DataFrame, n: int = 20, keys: str | Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ``keys`` order (all columns when no keys are
    given), a top-k that moves only ``n`` rows per partition."""
    order: list[Column] = [F.col(f"`{c}`") for c in (_keys(keys) if keys else df.columns)]
    return df.orderBy(*order).limit(n)
