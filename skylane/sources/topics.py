"""Message topics: a log of text messages with a partition and an offset.

Two transports share one row shape, ``(topic, topic_partition, topic_offset,
publish_ts, msg)``:

* a **topic folder**: Parquet files of message rows, appended by publishers
  and read as a batch or as a file stream (one file set per micro-batch);
* **Kafka**, through Spark's Kafka connector, when it is on the classpath.

Offsets rise within a partition and never repeat there; they need not be dense.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter
from pyspark.errors import AnalysisException

from skylane import storage
from skylane.defaults import MAX_FILES_PER_TRIGGER
from skylane.schemas import MESSAGE, names


def read_topic(spark: SparkSession, topic_path: str | list[str]) -> DataFrame:
    """Every message of a topic folder (or message file), from the earliest
    offset to the current end, values unchanged. A batch read: it stops at the end."""
    return spark.read.schema(MESSAGE).parquet(*([topic_path] if isinstance(topic_path, str) else topic_path))


def stream_topic(spark: SparkSession, topic_path: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """A topic folder as a stream from its earliest message, files in the order
    they were published. ``max_files_per_trigger`` bounds each micro-batch
    (default ``MAX_FILES_PER_TRIGGER``)."""
    reader = spark.readStream.schema(MESSAGE).option(
        "maxFilesPerTrigger", max_files_per_trigger or MAX_FILES_PER_TRIGGER)
    return reader.parquet(topic_path).select(names(MESSAGE))


def subscribe_folders(spark: SparkSession, topics_root: str, topics: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of comma-separated topics below ``topics_root`` (one folder each)."""
    names_ = [t.strip() for t in topics.split(",") if t.strip()]
    pattern = names_[0] if len(names_) == 1 else "{" + ",".join(names_) + "}"
    return stream_topic(spark, f"{topics_root.rstrip('/')}/{pattern}", max_files_per_trigger)


def kafka_available(spark: SparkSession) -> bool:
    """True when Spark's Kafka connector is on the session's classpath."""
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(
            "org.apache.spark.sql.kafka010.KafkaSourceProvider")
        return True
    except Exception:
        return False


def _require_kafka(spark: SparkSession) -> None:
    if not kafka_available(spark):
        raise RuntimeError("Spark's Kafka connector (spark-sql-kafka) is not on the classpath; "
                           "use a topic folder, or add the connector package")


def _kafka_rows(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("topic"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").cast(T.TimestampNTZType()).alias("publish_ts"),
        F.col("value").cast(T.StringType()).alias("msg"),
    )


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topics: str) -> DataFrame:
    """Comma-separated Kafka topics as a stream from the earliest offset, in the
    message row shape. Needs the Spark Kafka connector on the classpath."""
    _require_kafka(spark)
    df = (spark.readStream.format("kafka")
          .option("kafka.bootstrap.servers", bootstrap_servers)
          .option("subscribe", topics)
          .option("startingOffsets", "earliest")
          .load())
    return _kafka_rows(df)


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: str) -> DataFrame:
    """Comma-separated Kafka topics from the earliest to the latest offset, as a batch."""
    _require_kafka(spark)
    df = (spark.read.format("kafka")
          .option("kafka.bootstrap.servers", bootstrap_servers)
          .option("subscribe", topics)
          .option("startingOffsets", "earliest")
          .option("endingOffsets", "latest")
          .load())
    return _kafka_rows(df)


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish the ``msg`` column as unkeyed Kafka messages."""
    _require_kafka(messages.sparkSession)
    (messages.select(F.col("msg").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())


def stream_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> DataStreamWriter:
    """A writer that publishes the ``msg`` column of a stream as unkeyed Kafka messages."""
    _require_kafka(messages.sparkSession)
    return (messages.select(F.col("msg").alias("value")).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic))


def as_messages(values: DataFrame, topic: str, partitions: int = 3, first_offset: int = 0,
                msg: str = "msg") -> DataFrame:
    """Message rows for a table of values. Each value goes to a partition by the
    hash of its text; offsets start at ``first_offset`` and are unique and
    increasing in the order of the rows inside each Spark partition. No shuffle."""
    part = F.pmod(F.xxhash64(F.col(msg)), F.lit(partitions)).cast(T.IntegerType())
    offset: Column = F.monotonically_increasing_id() + F.lit(first_offset)
    return values.select(
        F.lit(topic).alias("topic"),
        part.alias("topic_partition"),
        offset.cast(T.LongType()).alias("topic_offset"),
        F.localtimestamp().alias("publish_ts"),
        F.col(msg).alias("msg"),
    )


_OFFSET_MARKERS = "_offsets"


def next_offset(spark: SparkSession, topic_path: str) -> int:
    """First free offset of a topic folder: read from the offset markers its
    publishers leave (a listing, not a scan), or, for a folder written without
    them, one more than the highest offset in it; 0 for an empty folder."""
    markers = storage.glob(spark, f"{topic_path.rstrip('/')}/{_OFFSET_MARKERS}/next-*")
    if markers:
        return max(int(m.rsplit("next-", 1)[1]) for m in markers)
    try:
        top = read_topic(spark, topic_path).agg(F.max("topic_offset")).first()[0]
    except AnalysisException:
        return 0
    return 0 if top is None else int(top) + 1


def _mark_next_offset(spark: SparkSession, topic_path: str, offset: int) -> None:
    storage.touch(spark, f"{topic_path.rstrip('/')}/{_OFFSET_MARKERS}/next-{offset:020d}")


def publish(messages: DataFrame, topic_path: str) -> None:
    """Append message rows to a topic folder as one new file set."""
    messages.select(names(MESSAGE)).write.mode("append").parquet(topic_path)


def publish_file(spark: SparkSession, path: str | list[str], topic_path: str, topic: str,
                 partitions: int = 3) -> DataFrame:
    """Producer: every line of a text file becomes one unkeyed message,
    unchanged, appended to the topic folder. Returns the published messages.

    One producer per topic folder: the next free offset is kept in a marker
    file beside the messages, so publishing costs the new lines only."""
    lines = spark.read.text(path).select(F.col("value").alias("msg"))
    first = next_offset(spark, topic_path)
    publish(as_messages(lines, topic, partitions, first), topic_path)
    sent = read_topic(spark, topic_path).where(F.col("topic_offset") >= F.lit(first))
    top = sent.agg(F.max("topic_offset")).first()[0]
    _mark_next_offset(spark, topic_path, first if top is None else int(top) + 1)
    return sent
