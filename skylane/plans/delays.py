"""Where and when delays arise: spells of delays, percentiles, fair comparison of carriers, the delay
record behind each flight, and other flights for the passengers of cancelled ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylane.defaults import DELAY_THRESHOLD
from skylane.functions.columns import departure_hour
from skylane.operators import episodes, percentiles, rebooking
from skylane.operators.cleaning import drop_incomplete
from skylane.plans.history import SERVICE
from skylane.schemas import RAW, names
from skylane.session import new_work_folder
from skylane.sources.tables import read_table


def delay_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Spells in which an airport kept sending flights off late."""
    return episodes.delay_episodes(read_table(spark, tables, "ontime_raw"))


def rebook_cancelled_flights(spark: SparkSession, tables: str) -> DataFrame:
    """The earliest way to arrive on the day for passengers of each cancelled departure."""
    return rebooking.rebook_cancelled(read_table(spark, tables, "ontime_raw"))


def route_delay_percentiles(spark: SparkSession, tables: str, stored: str | None = None) -> DataFrame:
    """Typical and extreme departure delays per route, month and year. The monthly summaries are
    written to the new folder ``stored``, and all results come from there."""
    stored = stored or new_work_folder(spark, "delay-summaries")
    percentiles.monthly_summaries(read_table(spark, tables, "flights_history")).write.parquet(stored)
    return percentiles.percentiles_by_period(spark.read.parquet(stored))


def carrier_delay_vs_expected(spark: SparkSession, tables: str) -> DataFrame:
    """Delayed departures of each carrier against the number to expect from the airports and hours
    at which it flies. Flights are added up by carrier, origin and hour before anything is joined."""
    flights = drop_incomplete(read_table(spark, tables, "ontime_raw").select(names(RAW)))
    slot = ["origin", "hour"]
    own = flights.groupBy("carrier", "origin", departure_hour("crs_dep_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("dep_delay_new") >= DELAY_THRESHOLD).alias("delayed"))
    everyone = Window.partitionBy(*slot)
    rate = F.sum("delayed").over(everyone) / F.sum("flights").over(everyone)
    carriers = own.withColumn("expected", F.col("flights") * rate).groupBy("carrier").agg(
        *[F.sum(c).alias(c) for c in ("flights", "delayed", "expected")])
    return carriers.withColumn("ratio", F.when(F.col("expected") > 0, F.col("delayed") / F.col("expected")))


def flight_history_features(spark: SparkSession, tables: str, days: int = 28) -> DataFrame:
    """Each flight with the delay record of its airport, route and service over the ``days`` days
    before its own. Flights are added up by day before the days are, so an airport brings one row
    for each day."""
    flights = read_table(spark, tables, "flights_history").groupBy(*SERVICE, "fldate").agg(
        F.max((F.coalesce("depdelay", F.lit(0.0)) >= DELAY_THRESHOLD).cast("double")).alias("label"))
    dated = flights.withColumn("day", F.unix_date(F.to_date("fldate")))
    for name, keys in {"origin": ["origin"], "route": ["origin", "dest"], "service": SERVICE}.items():
        before = Window.partitionBy(*keys).orderBy("day").rangeBetween(-days, -1)
        by_day = dated.groupBy(*keys, "day").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("late"))
        record = by_day.select(*keys, "day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias(f"{name}_flights"),
                               (F.sum("late").over(before) / F.sum("n").over(before)).alias(f"{name}_share"))
        dated = dated.join(record, [*keys, "day"])
    return dated.select(*SERVICE, "fldate", "label", "origin_share", "route_share", "service_share", "service_flights")


# --- The same results in DuckDB SQL -------------------------------------------------

DELAY_EPISODES_SQL = """
WITH f AS (
  SELECT DISTINCT * FROM ontime_raw WHERE crs_dep_time IS NOT NULL AND dep_delay_new >= 40 AND NOT isnan(dep_delay_new)
), t AS (
  SELECT origin, dep_delay_new, CAST(fl_date AS TIMESTAMP) + to_minutes(CAST(crs_dep_time // 100 * 60 + crs_dep_time % 100 AS INTEGER)) AS dep FROM f
), n AS (
  SELECT *, CASE WHEN dep - lag(dep) OVER (PARTITION BY origin ORDER BY dep) <= INTERVAL 60 MINUTES THEN 0 ELSE 1 END AS new FROM t
), e AS (
  SELECT *, sum(new) OVER (PARTITION BY origin ORDER BY dep, new DESC ROWS UNBOUNDED PRECEDING) AS episode FROM n
)
SELECT origin, min(dep) AS first_dep, max(dep) AS last_dep, count(*) AS flights, max(dep_delay_new) AS max_delay
FROM e GROUP BY origin, episode
"""

# Every chain of flights is formed here.
REBOOK_CANCELLED_FLIGHTS_SQL = """
WITH c AS (
  SELECT DISTINCT fl_date, origin, dest, crs_dep_time FROM ontime_raw WHERE dep_delay_new IS NULL AND crs_dep_time IS NOT NULL
), u AS (
  SELECT DISTINCT fl_date AS d, origin AS o, dest AS t, crs_arr_time AS a,
         crs_dep_time // 100 * 60 + crs_dep_time % 100 AS leaves, crs_arr_time // 100 * 60 + crs_arr_time % 100 AS lands
  FROM ontime_raw WHERE dep_delay_new IS NOT NULL AND arr_delay_new IS NOT NULL AND crs_arr_time > crs_dep_time
), one AS (
  SELECT c.*, u.t, u.a, u.lands, 1 AS flights FROM c JOIN u ON d = fl_date AND o = origin AND leaves >= crs_dep_time // 100 * 60 + crs_dep_time % 100
), two AS (
  SELECT DISTINCT fl_date, origin, dest, crs_dep_time, u.t, u.a, u.lands, 2 AS flights FROM one JOIN u ON d = fl_date AND o = one.t AND leaves >= one.lands + 45
), three AS (
  SELECT fl_date, origin, dest, crs_dep_time, u.t, u.a, u.lands, 3 AS flights FROM two JOIN u ON d = fl_date AND o = two.t AND u.t = dest AND leaves >= two.lands + 45
), best AS (
  SELECT fl_date, origin, dest, crs_dep_time, a AS arrival, flights
  FROM (FROM one UNION ALL FROM two UNION ALL FROM three) WHERE t = dest
  QUALIFY row_number() OVER (PARTITION BY fl_date, origin, dest, crs_dep_time ORDER BY a, flights) = 1
)
SELECT c.*, arrival, flights FROM c LEFT JOIN best USING (fl_date, origin, dest, crs_dep_time)
"""

CARRIER_DELAY_VS_EXPECTED_SQL = """
WITH f AS (
  SELECT carrier, dep_delay_new >= 40 AS late, avg(CAST(dep_delay_new >= 40 AS INTEGER)) OVER (PARTITION BY origin, (crs_dep_time + 50) // 100) AS rate
  FROM ontime_raw
  WHERE day_of_month IS NOT NULL AND day_of_week IS NOT NULL AND fl_date IS NOT NULL AND carrier IS NOT NULL
    AND fl_num IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND crs_dep_time IS NOT NULL AND crs_arr_time IS NOT NULL
    AND NOT isnan(dep_delay_new) AND NOT isnan(arr_delay_new) AND NOT isnan(crs_elapsed_time) AND NOT isnan(distance)
)
SELECT carrier, count(*) AS flights, count(*) FILTER (WHERE late) AS delayed, sum(rate) AS expected,
       CASE WHEN sum(rate) > 0 THEN count(*) FILTER (WHERE late) / sum(rate) END AS ratio
FROM f GROUP BY carrier
"""

FLIGHT_HISTORY_FEATURES_SQL = """
WITH f AS (
  SELECT carrier, flnum, origin, dest, fldate, CAST(fldate AS DATE) AS day, CAST(max(CASE WHEN depdelay >= 40 THEN 1 ELSE 0 END) AS DOUBLE) AS label
  FROM flights_history GROUP BY ALL
)
SELECT carrier, flnum, origin, dest, fldate, label,
       avg(label) OVER (PARTITION BY origin ORDER BY day RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS origin_share,
       avg(label) OVER (PARTITION BY origin, dest ORDER BY day RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS route_share,
       avg(label) OVER w AS service_share, count(*) OVER w AS service_flights
FROM f WINDOW w AS (PARTITION BY carrier, flnum, origin, dest ORDER BY day RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""
