"""Reports over months of flights and of published predictions: services that are late again and
again, how well the live model did, and connections that delays break."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylane.defaults import DELAY_THRESHOLD
from skylane.functions.messages import decoded_records
from skylane.operators.connections import missed_connections
from skylane.schemas import SCORED
from skylane.sources.tables import read_table

SERVICE = ["carrier", "flnum", "origin", "dest"]


def _delayed() -> F.Column:
    """Whether the delay is known and long; never null."""
    delay = F.col("depdelay")
    return F.coalesce((delay >= F.lit(DELAY_THRESHOLD)) & ~F.isnan(delay), F.lit(False))


def _scored_history(spark: SparkSession, tables: str, fields: list[str], keep: list[str]) -> DataFrame:
    """The named fields of every decodable scored message, with columns of its position."""
    schema = T.StructType([f for f in SCORED.fields if f.name in fields])
    return decoded_records(read_table(spark, tables, "scored_history"), schema, keep=keep)


def chronic_late_services(spark: SparkSession, tables: str, fewest_flights: int = 10) -> DataFrame:
    """Services that left late on at least half of their flights for two or more months running,
    one row per unbroken run of such months. Repeated rows of a flight are one flight."""
    flights = read_table(spark, tables, "flights_history").where("fldate IS NOT NULL").groupBy(*SERVICE, "fldate").agg(
        F.max(_delayed()).alias("late"))
    months = flights.groupBy(*SERVICE, F.substring("fldate", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if("late").alias("delayed"))
    late = months.where((F.col("flights") >= fewest_flights) & (2 * F.col("delayed") >= F.col("flights")))
    # Within a run, the month's number and its rank rise together.
    number = F.expr("12 * CAST(substring(month, 1, 4) AS int) + CAST(substring(month, 6, 2) AS int)")
    rank = F.row_number().over(Window.partitionBy(*SERVICE).orderBy("month"))
    runs = late.withColumn("run", number - rank).groupBy(*SERVICE, "run").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count(F.lit(1)).cast("int").alias("months"),
        F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed"))
    return runs.where("months >= 2").drop("run")


def match_predictions_to_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """The latest prediction of every flight against what the flight files later say: ``status`` is
    right, wrong, no_outcome, or conflict where the files disagree about the flight."""
    position = ["publish_ts", "topic_partition", "topic_offset"]
    said = _scored_history(spark, tables, ["_id", "pred_dtree"], position).where("_id IS NOT NULL AND pred_dtree IS NOT NULL")
    latest = said.groupBy("_id").agg(F.max(F.struct(*position, "pred_dtree")).alias("latest")).select("_id", "latest.pred_dtree")
    key = F.concat("carrier", F.lit("_"), "fldate", F.lit("_"), "origin", F.lit("_"), "dest", F.lit("_"), "flnum")
    outcomes = read_table(spark, tables, "flights_history").select(key.alias("_id"), _delayed().cast("double").alias("late")).where(
        "_id IS NOT NULL").groupBy("_id").agg(F.min("late").alias("least"), F.max("late").alias("most"))
    label = F.when(F.col("least") == F.col("most"), F.col("most"))
    status = (F.when(F.col("most").isNull(), "no_outcome").when(F.col("least") != F.col("most"), "conflict")
              .when(F.col("pred_dtree") == F.col("most"), "right").otherwise("wrong"))
    return latest.join(outcomes, "_id", "left").select("_id", "pred_dtree", label.alias("label"), status.alias("status"))


def model_drift_by_week(spark: SparkSession, tables: str) -> DataFrame:
    """Share of flights predicted late against the share that were late, per week (from Monday) and
    origin, over messages that have both. ``drift`` is negative when the model misses delays."""
    used = _scored_history(spark, tables, ["origin", "label", "pred_dtree"], ["publish_ts"]).where(
        "label IS NOT NULL AND pred_dtree IS NOT NULL")
    day = F.col("publish_ts").cast("date")
    share = lambda c: F.avg((F.col(c) == 1.0).cast("double"))
    return (used.groupBy(F.date_sub(day, F.weekday(day)).alias("week_start"), "origin")
            .agg(F.count(F.lit(1)).alias("n"), share("pred_dtree").alias("predicted_share"), share("label").alias("actual_share"))
            .withColumn("drift", F.col("predicted_share") - F.col("actual_share"))
            .orderBy(F.col("origin").asc_nulls_first(), F.col("week_start").asc_nulls_first()))


def missed_connections_by_hub(spark: SparkSession, tables: str) -> DataFrame:
    """Connections on offer per airport, and those that a late arrival breaks."""
    return missed_connections(read_table(spark, tables, "ontime_raw"))


# --- The same results in DuckDB SQL -------------------------------------------------

CHRONIC_LATE_SERVICES_SQL = """
WITH f AS (
  SELECT carrier, flnum, origin, dest, fldate,
         max(CASE WHEN depdelay >= 40 AND NOT isnan(depdelay) THEN 1 ELSE 0 END) AS late
  FROM flights_history WHERE fldate IS NOT NULL GROUP BY ALL
), m AS (
  SELECT carrier, flnum, origin, dest, date_trunc('month', CAST(fldate AS DATE)) AS month,
         count(*) AS flights, CAST(sum(late) AS BIGINT) AS delayed
  FROM f GROUP BY ALL HAVING count(*) >= 10 AND 2 * sum(late) >= count(*)
), r AS (
  SELECT *, month - to_months(CAST(row_number() OVER (PARTITION BY carrier, flnum, origin, dest ORDER BY month) AS INTEGER)) AS run FROM m
)
SELECT carrier, flnum, origin, dest, strftime(min(month), '%Y-%m') AS first_month, strftime(max(month), '%Y-%m') AS last_month,
       CAST(count(*) AS INTEGER) AS months, CAST(sum(flights) AS BIGINT) AS flights, CAST(sum(delayed) AS BIGINT) AS delayed
FROM r GROUP BY carrier, flnum, origin, dest, run HAVING count(*) >= 2
"""

# Decodable messages of the scored history.
_HISTORY_CTE = """
WITH s AS (
  SELECT publish_ts, topic_partition, topic_offset, json_extract_string(msg, '$._id') AS _id,
         json_extract_string(msg, '$.origin') AS origin,
         TRY_CAST(json_extract(msg, '$.label') AS DOUBLE) AS label,
         TRY_CAST(json_extract(msg, '$.pred_dtree') AS DOUBLE) AS pred_dtree
  FROM scored_history WHERE msg IS NOT NULL AND json_valid(msg) AND json_type(msg) = 'OBJECT'
)"""

MATCH_PREDICTIONS_TO_OUTCOMES_SQL = _HISTORY_CTE + """, p AS (
  SELECT _id, pred_dtree FROM s WHERE _id IS NOT NULL AND pred_dtree IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY publish_ts DESC, topic_partition DESC, topic_offset DESC) = 1
), o AS (
  SELECT carrier || '_' || fldate || '_' || origin || '_' || dest || '_' || flnum AS _id,
         CASE WHEN depdelay >= 40 AND NOT isnan(depdelay) THEN 1.0::DOUBLE ELSE 0.0 END AS late
  FROM flights_history
), g AS (SELECT _id, min(late) AS least, max(late) AS most FROM o GROUP BY _id)
SELECT p._id, pred_dtree, CASE WHEN least = most THEN most END AS label,
       CASE WHEN most IS NULL THEN 'no_outcome' WHEN least <> most THEN 'conflict'
            WHEN pred_dtree = most THEN 'right' ELSE 'wrong' END AS status
FROM p LEFT JOIN g ON p._id = g._id
"""

MODEL_DRIFT_BY_WEEK_SQL = _HISTORY_CTE + """
SELECT CAST(date_trunc('week', publish_ts) AS DATE) AS week_start, origin, count(*) AS n,
       avg(CAST(pred_dtree = 1 AS INTEGER)) AS predicted_share, avg(CAST(label = 1 AS INTEGER)) AS actual_share,
       avg(CAST(pred_dtree = 1 AS INTEGER)) - avg(CAST(label = 1 AS INTEGER)) AS drift
FROM s WHERE label IS NOT NULL AND pred_dtree IS NOT NULL
GROUP BY ALL ORDER BY origin NULLS FIRST, week_start NULLS FIRST
"""

# Every pair of flights is formed here.
MISSED_CONNECTIONS_BY_HUB_SQL = """
WITH f AS (
  SELECT DISTINCT * FROM ontime_raw
  WHERE day_of_month IS NOT NULL AND day_of_week IS NOT NULL AND fl_date IS NOT NULL AND carrier IS NOT NULL
    AND fl_num IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND crs_dep_time IS NOT NULL AND crs_arr_time IS NOT NULL
    AND NOT isnan(dep_delay_new) AND NOT isnan(arr_delay_new) AND NOT isnan(crs_elapsed_time) AND NOT isnan(distance)
), t AS (
  SELECT *, crs_arr_time // 100 * 60 + crs_arr_time % 100 AS lands, crs_dep_time // 100 * 60 + crs_dep_time % 100 AS leaves FROM f
), c AS (
  SELECT i.dest AS hub, i.arr_delay_new > o.leaves - i.lands AS missed
  FROM t i JOIN t o ON i.carrier = o.carrier AND i.fl_date = o.fl_date AND i.dest = o.origin
  WHERE o.dest <> i.origin AND i.crs_arr_time > i.crs_dep_time AND o.leaves - i.lands BETWEEN 45 AND 180
)
SELECT hub, count(*) AS connections, count(*) FILTER (WHERE missed) AS missed,
       CAST(count(*) FILTER (WHERE missed) AS DOUBLE) / count(*) AS missed_share
FROM c GROUP BY hub
"""
