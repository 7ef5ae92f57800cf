"""Forecasts joined with their outcomes while both stream in.

A scored message without a label is a forecast, one with a label tells the outcome. The stream
joins each forecast with the outcomes of its flight that follow within some days, and forgets
messages that can no longer find a partner: its state holds those days and no more. A forecast
that finds none is given without an outcome once its time is over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skylane.defaults import STREAM_TRIGGER
from skylane.functions.messages import decoded_records
from skylane.schemas import MESSAGE_POSITION, SCORED
from skylane.sources.topics import read_topic, stream_topic
from skylane.streaming.runner import with_trigger

USED = T.StructType([f for f in SCORED.fields if f.name in ("_id", "label", "pred_dtree")])
#: Days in which an outcome can follow, and by how many hours a message may come out of order.
DAYS, LATE_HOURS = 7, 24


def _forecasts(messages: DataFrame) -> DataFrame:
    records = decoded_records(messages, USED, keep=[c for c in messages.columns if c != "msg"])
    return records.where("_id IS NOT NULL AND pred_dtree IS NOT NULL AND label IS NULL").drop("label", "publish_ts")


def _outcomes(messages: DataFrame) -> DataFrame:
    records = decoded_records(messages, USED, keep=["topic_partition", "topic_offset", "publish_ts", "told"])
    return records.where("_id IS NOT NULL AND label IS NOT NULL").select(
        F.col("_id").alias("flight"), "label", "told", F.col("publish_ts").alias("outcome_ts"),
        F.col("topic_partition").alias("outcome_partition"), F.col("topic_offset").alias("outcome_offset"))


def stream_forecast_feedback(spark: SparkSession, topic: str, out: str, checkpoint: str,
                             trigger: str | None = STREAM_TRIGGER, max_files_per_trigger: int | None = None,
                             available_now: bool = False) -> StreamingQuery:
    """Writes each forecast of a topic folder with every outcome that follows within DAYS days to
    the folder ``out``; one without any is written once, when these days are over. Messages more
    than LATE_HOURS hours behind the newest may be left out."""
    # Watermarks take instants, not clock times. Every message moves them on, whatever it says.
    read = lambda name: stream_topic(spark, topic, max_files_per_trigger).withColumn(
        name, F.col("publish_ts").cast("timestamp")).withWatermark(name, f"{LATE_HOURS} hours")
    follows = F.expr(f"_id = flight AND told > said AND told <= said + INTERVAL {DAYS} DAYS")
    joined = _forecasts(read("said")).join(_outcomes(read("told")), follows, "left_outer").drop("flight", "said", "told")
    writer = joined.writeStream.format("parquet").outputMode("append").option("path", out).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger, available_now).start()


def read_forecast_feedback(spark: SparkSession, topic: str, out: str) -> DataFrame:
    """One row per forecast so far: its position, ``_id`` and ``pred_dtree``, and the ``label`` and
    ``outcome_ts`` of its first outcome. Both are null if none has come, also while one still may.

    Forecasts that still wait are in the stream's state alone, so they are read from the newest
    days of the topic."""
    place = F.struct("outcome_ts", "outcome_partition", "outcome_offset", "label")
    forecast = [*MESSAGE_POSITION, "_id", "pred_dtree"]
    given = spark.read.parquet(out).groupBy(*forecast).agg(F.min(F.when(F.col("outcome_ts").isNotNull(), place)).alias("first"))
    messages = read_topic(spark, topic)
    newest = messages.agg(F.max("publish_ts")).first()[0]
    waiting = _forecasts(messages.where(F.col("publish_ts") >= F.lit(newest) - F.expr(f"INTERVAL {2 * LATE_HOURS + 24 * DAYS} HOURS")))
    open_ = waiting.join(given, list(MESSAGE_POSITION), "left_anti").select(
        *forecast, F.lit(None).cast("double").alias("label"), F.lit(None).cast("timestamp_ntz").alias("outcome_ts"))
    return given.select(*forecast, "first.label", "first.outcome_ts").unionByName(open_)


# The result after all of scored_history, in DuckDB SQL.
FORECAST_FEEDBACK_SQL = """
WITH s AS (
  SELECT topic, topic_partition, topic_offset, publish_ts, json_extract_string(msg, '$._id') AS _id,
         TRY_CAST(json_extract(msg, '$.label') AS DOUBLE) AS label, TRY_CAST(json_extract(msg, '$.pred_dtree') AS DOUBLE) AS pred_dtree
  FROM (SELECT * FROM scored_history WHERE msg IS NOT NULL AND json_valid(msg) AND json_type(msg) = 'OBJECT')
  WHERE json_extract_string(msg, '$._id') IS NOT NULL
)
SELECT f.topic, f.topic_partition, f.topic_offset, f._id, f.pred_dtree, o.label, o.publish_ts AS outcome_ts
FROM s f LEFT JOIN s o ON f._id = o._id AND o.label IS NOT NULL AND o.publish_ts > f.publish_ts AND o.publish_ts <= f.publish_ts + INTERVAL 7 DAYS
WHERE f.label IS NULL AND f.pred_dtree IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f.topic, f.topic_partition, f.topic_offset
                           ORDER BY o.publish_ts, o.topic_partition, o.topic_offset) = 1
"""
