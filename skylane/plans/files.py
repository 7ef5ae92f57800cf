"""Jobs that start from files or topics instead of a folder of tables: CSV exports to keyed flights,
JSON-lines flights to a saved model or its evaluation, and lines to a topic and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylane.defaults import MAX_DEPTHS
from skylane.modeling import training as MT
from skylane.operators.metrics import evaluation_summary
from skylane.operators.cleaning import key_raw
from skylane.schemas import KEYED
from skylane.sources.archive import merge_flights, read_archive
from skylane.sources.csv import read_raw_csv
from skylane.sources.jsonlines import read_json_lines, write_and_reread
from skylane.sources.topics import publish_file, read_kafka, read_topic, write_kafka


def key_files(spark: SparkSession, exports: str | list[str], out: str) -> DataFrame:
    """Cleans CSV export files and writes their keyed flights as JSON lines to the new folder ``out``."""
    return write_and_reread(key_raw(read_raw_csv(spark, exports)), out, KEYED)


def archive_files(spark: SparkSession, exports: str | list[str], archive: str) -> DataFrame:
    """Merges CSV export files into the archive of keyed flights in folder ``archive``, and counts the
    stored flights of each month."""
    merge_flights(key_raw(read_raw_csv(spark, exports)), archive)
    return read_archive(spark, archive).groupBy("month").count().orderBy("month")


def train_files(spark: SparkSession, flights: str | list[str], out: str) -> DataFrame:
    """Trains the delay model on JSON-lines files of keyed flights and saves it as the latest in the
    model folder ``out``."""
    trained = MT.cross_validate(read_json_lines(spark, flights), MAX_DEPTHS)
    MT.save_model(trained.model, out)
    return MT.training_summary(spark, trained)


def evaluate_files(spark: SparkSession, flights: str | list[str], model: str) -> DataFrame:
    """Scores JSON-lines files of keyed flights with a saved model and reports in one row how often
    it is right. Lines that are no flight are left out."""
    return evaluation_summary(MT.score(MT.load_model(model), read_json_lines(spark, flights).dropna("all")))


def publish_lines(spark: SparkSession, files: str | list[str], topic: str, kafka_servers: str | None = None) -> DataFrame:
    """Publishes every line of text files, unchanged, as a message: to a topic folder, or to a topic
    of Kafka. Returns the messages."""
    if not kafka_servers:
        return publish_file(spark, files, topic, topic.rstrip("/").rsplit("/", 1)[-1])
    lines = spark.read.text(files).withColumnRenamed("value", "msg")
    write_kafka(lines, kafka_servers, topic)
    return lines


def read_messages(spark: SparkSession, topic: str, kafka_servers: str | None = None) -> DataFrame:
    """All messages of a topic folder, or of a topic of Kafka, from the first to the present end."""
    return read_kafka(spark, kafka_servers, topic) if kafka_servers else read_topic(spark, topic)
