"""A stored table of scored flights, one record per flight, that a stream keeps up to date.

Each micro-batch adds the newest record of its flights to the store. As batches are merged, so are
the records of a flight: each is written again a few times at most, however large the store is.
Readers take of each flight the newest record. So a batch costs what is in it, the order in which
messages arrive does not matter, and reading one twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skylane.defaults import STREAM_TRIGGER
from skylane.functions.messages import decoded_records
from skylane.schemas import MESSAGE, SCORED, names
from skylane.sources.topics import stream_topic
from skylane.streaming.outputs import merge_outputs, read_batch_output, write_batch_output
from skylane.streaming.runner import with_trigger

#: What makes a message newer than another, in this order.
AGE = ["publish_ts", "topic_partition", "topic_offset"]


def newest_records(records: DataFrame) -> DataFrame:
    """The whole newest record of each ``_id``."""
    fields = [c for c in records.columns if c not in ("_id", *AGE)]
    return records.groupBy("_id").agg(F.max(F.struct(*AGE, *fields)).alias("newest")).select("_id", "newest.*")


def _stored(spark: SparkSession, root: str) -> DataFrame:
    shape = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in [*SCORED.fields, *(MESSAGE[c] for c in AGE)])
    return newest_records(read_batch_output(spark, root, "updates", shape))


def stream_flight_store(spark: SparkSession, topic: str | DataFrame, root: str, checkpoint: str,
                        trigger: str | None = STREAM_TRIGGER, max_files_per_trigger: int | None = None,
                        available_now: bool = False) -> StreamingQuery:
    """Keeps the store in folder ``root`` up to date with a topic of scored flights (a topic folder,
    or a stream of messages). Messages that are not one JSON object with an ``_id`` change nothing."""
    def process(batch: DataFrame, batch_id: int) -> None:
        records = decoded_records(batch, SCORED, keep=AGE).where("_id IS NOT NULL")
        write_batch_output(newest_records(records), root, "updates", batch_id)
        merge_outputs(batch.sparkSession, root, "updates", batch_id, newest_records)

    messages = topic if isinstance(topic, DataFrame) else stream_topic(spark, topic, max_files_per_trigger)
    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger, available_now).start()


def read_flight_store(spark: SparkSession, root: str) -> DataFrame:
    """The store as it is now: the fields of each flight's newest message, and its ``publish_ts``."""
    return _stored(spark, root).select(*names(SCORED), "publish_ts")


# What the store holds after all of scored_history, in DuckDB SQL.
FLIGHT_STORE_SQL = """
SELECT json_extract_string(msg, '$._id') AS _id,
       TRY_CAST(json_extract(msg, '$.dofW') AS INTEGER) AS dofW, json_extract_string(msg, '$.carrier') AS carrier,
       json_extract_string(msg, '$.origin') AS origin, json_extract_string(msg, '$.dest') AS dest,
       TRY_CAST(json_extract(msg, '$.crsdephour') AS INTEGER) AS crsdephour,
       TRY_CAST(json_extract(msg, '$.crsdeptime') AS DOUBLE) AS crsdeptime,
       TRY_CAST(json_extract(msg, '$.crsarrtime') AS DOUBLE) AS crsarrtime,
       TRY_CAST(json_extract(msg, '$.crselapsedtime') AS DOUBLE) AS crselapsedtime,
       TRY_CAST(json_extract(msg, '$.label') AS DOUBLE) AS label,
       TRY_CAST(json_extract(msg, '$.pred_dtree') AS DOUBLE) AS pred_dtree, publish_ts
FROM (SELECT * FROM scored_history WHERE msg IS NOT NULL AND json_valid(msg) AND json_type(msg) = 'OBJECT')
WHERE json_extract_string(msg, '$._id') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY json_extract_string(msg, '$._id')
                           ORDER BY publish_ts DESC, topic_partition DESC, topic_offset DESC) = 1
"""
