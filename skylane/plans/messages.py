"""Message and JSON jobs: decoding, encoding, the JSON-lines sink and draining
a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylane.functions.messages import decode_messages, encode_json as encode
from skylane.schemas import FLIGHT, MESSAGE_POSITION
from skylane.session import new_work_folder
from skylane.sources.jsonlines import write_and_reread
from skylane.sources.tables import read_table, table_path
from skylane.sources.topics import read_topic


def decode_json(spark: SparkSession, tables: str) -> DataFrame:
    """Every flight message with its position, whether it decoded, and its
    typed Flight fields."""
    return decode_messages(read_table(spark, tables, "flight_messages"), FLIGHT,
                           keep=list(MESSAGE_POSITION), flag="decoded")


def encode_json(spark: SparkSession, tables: str) -> DataFrame:
    """Each test flight as one JSON object string, null fields left out."""
    return encode(read_table(spark, tables, "flights_test"))


def json_sink(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the test flights as JSON lines into a new folder and read it back."""
    return write_and_reread(read_table(spark, tables, "flights_test"),
                            out or new_work_folder(spark, "json"), FLIGHT)


def drain_topic(spark: SparkSession, tables: str) -> DataFrame:
    """The flight topic read from its earliest message to its end, values
    unchanged; the read stops at the end."""
    return read_topic(spark, table_path(tables, "flight_messages")).select(
        *MESSAGE_POSITION, "msg")


# --- The same results in DuckDB SQL -------------------------------------------------

DECODE_JSON_SQL = """
WITH m0 AS (
  SELECT topic, topic_partition, topic_offset,
         CASE WHEN msg IS NOT NULL AND json_valid(msg) THEN json_type(msg) = 'OBJECT' ELSE false END
           AS decoded,
         msg AS raw
  FROM flight_messages
), m AS (
  SELECT *, CASE WHEN decoded THEN raw END AS msg FROM m0
)
SELECT topic, topic_partition, topic_offset, decoded,
       CASE WHEN decoded THEN json_extract_string(msg, '$._id') END AS _id,
       CASE WHEN decoded THEN TRY_CAST(json_extract(msg, '$.dofW') AS INTEGER) END AS dofW,
       CASE WHEN decoded THEN json_extract_string(msg, '$.carrier') END AS carrier,
       CASE WHEN decoded THEN json_extract_string(msg, '$.origin') END AS origin,
       CASE WHEN decoded THEN json_extract_string(msg, '$.dest') END AS dest,
       CASE WHEN decoded THEN TRY_CAST(json_extract(msg, '$.crsdephour') AS INTEGER) END AS crsdephour,
       CASE WHEN decoded THEN TRY_CAST(json_extract(msg, '$.crsdeptime') AS DOUBLE) END AS crsdeptime,
       CASE WHEN decoded THEN TRY_CAST(json_extract(msg, '$.depdelay') AS DOUBLE) END AS depdelay,
       CASE WHEN decoded THEN TRY_CAST(json_extract(msg, '$.crsarrtime') AS DOUBLE) END AS crsarrtime,
       CASE WHEN decoded THEN TRY_CAST(json_extract(msg, '$.arrdelay') AS DOUBLE) END AS arrdelay,
       CASE WHEN decoded THEN TRY_CAST(json_extract(msg, '$.crselapsedtime') AS DOUBLE) END AS crselapsedtime,
       CASE WHEN decoded THEN TRY_CAST(json_extract(msg, '$.dist') AS DOUBLE) END AS dist
FROM m
"""

DRAIN_TOPIC_SQL = "SELECT topic, topic_partition, topic_offset, msg FROM flight_messages"

JSON_SINK_SQL = "SELECT * FROM flights_test"
