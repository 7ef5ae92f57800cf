"""A live board of delays per origin and departure hour, kept up to date from the flight topic.

The newest record of every flight is stored, so a late message corrects the hour of its flight and
a message read twice changes nothing. After each micro-batch the board is worked out again for the
dates it has flights of, from the stored flights of these dates alone. Readers take of each date
the newest board."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skylane.defaults import DELAY_THRESHOLD, STREAM_TRIGGER
from skylane.functions.messages import decoded_records
from skylane.schemas import FLIGHT
from skylane.sources.topics import stream_topic
from skylane.streaming.outputs import merge_outputs, read_batch_output, write_batch_output
from skylane.streaming.runner import with_trigger
from skylane.streaming.store import AGE, newest_records

USED = T.StructType([f for f in FLIGHT.fields if f.name in ("_id", "origin", "crsdephour", "depdelay")])
BOARD = "fldate string, crsdephour int, origin string, flights long, departed long, delayed long"


def flight_records(messages: DataFrame) -> DataFrame:
    """The newest record of each flight of some messages, with ``fldate``, the second part of its
    ``_id``. Messages without _id, origin or departure hour are left out."""
    parts = F.split("_id", "_", 3)
    records = decoded_records(messages, USED, keep=AGE).where("_id IS NOT NULL AND origin IS NOT NULL AND crsdephour IS NOT NULL")
    return newest_records(records.where(F.size(parts) == 3).withColumn("fldate", F.get(parts, F.lit(1))))


def board(flights: DataFrame) -> DataFrame:
    """Flights, those that have left, and those that left late, per date, hour and origin."""
    return flights.groupBy("fldate", "crsdephour", "origin").agg(
        F.count(F.lit(1)).alias("flights"), F.count("depdelay").alias("departed"),
        F.count_if(F.col("depdelay") >= DELAY_THRESHOLD).alias("delayed"))


def newest_boards(boards: DataFrame) -> DataFrame:
    """Of each date the rows of the last batch that worked it out."""
    last = F.max("batch_id").over(Window.partitionBy("fldate"))
    return boards.withColumn("last", last).where("batch_id = last").drop("last")


def stream_departure_board(spark: SparkSession, topic: str | DataFrame, root: str, checkpoint: str,
                           trigger: str | None = STREAM_TRIGGER, max_files_per_trigger: int | None = None,
                           available_now: bool = False) -> StreamingQuery:
    """Keeps the board in folder ``root`` up to date with a topic of flights (a topic folder, or a
    stream of messages)."""
    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        updates = flight_records(batch).persist()
        try:
            write_batch_output(updates, root, "flights", batch_id)
            dates = [r["fldate"] for r in updates.select("fldate").distinct().collect()]
        finally:
            updates.unpersist()
        if dates:
            stored = read_batch_output(session, root, "flights").where(F.col("fldate").isin(dates))
            write_batch_output(board(newest_records(stored.drop("batch_id"))), root, "board", batch_id)
        merge_outputs(session, root, "flights", batch_id, newest_records)
        merge_outputs(session, root, "board", batch_id, newest_boards)

    messages = topic if isinstance(topic, DataFrame) else stream_topic(spark, topic, max_files_per_trigger)
    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger, available_now).start()


def read_departure_board(spark: SparkSession, root: str) -> DataFrame:
    """The board as it is now. ``delayed_share`` is the late ones' share of those that have left."""
    rows = newest_boards(read_batch_output(spark, root, "board", BOARD)).drop("batch_id")
    return rows.withColumn("delayed_share", F.when(F.col("departed") > 0, F.col("delayed") / F.col("departed")))


# The board after all of flight_messages, in DuckDB SQL.
DEPARTURE_BOARD_SQL = """
WITH m AS (
  SELECT publish_ts, topic_partition, topic_offset, json_extract_string(msg, '$._id') AS _id,
         json_extract_string(msg, '$.origin') AS origin, TRY_CAST(json_extract(msg, '$.crsdephour') AS INTEGER) AS crsdephour,
         TRY_CAST(json_extract(msg, '$.depdelay') AS DOUBLE) AS depdelay
  FROM (SELECT * FROM flight_messages WHERE msg IS NOT NULL AND json_valid(msg) AND json_type(msg) = 'OBJECT')
), f AS (
  SELECT *, string_split(_id, '_')[2] AS fldate FROM m
  WHERE _id IS NOT NULL AND origin IS NOT NULL AND crsdephour IS NOT NULL AND len(string_split(_id, '_')) >= 3
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY publish_ts DESC, topic_partition DESC, topic_offset DESC) = 1
)
SELECT fldate, crsdephour, origin, count(*) AS flights, count(depdelay) AS departed,
       count(*) FILTER (WHERE depdelay >= 40) AS delayed,
       CASE WHEN count(depdelay) > 0 THEN count(*) FILTER (WHERE depdelay >= 40) / CAST(count(depdelay) AS DOUBLE) END AS delayed_share
FROM f GROUP BY fldate, crsdephour, origin
"""
