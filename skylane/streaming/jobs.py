"""Streaming jobs over topic folders.

Every job loads what it needs (such as the model) once, before its stream
starts, writes through a checkpointed sink and, for tests and one-off runs,
can be drained: process what is available now, then stop. The input topic is
a topic folder path, or a streaming DataFrame in the message row shape, so the
same jobs run over Kafka (``skylane.sources.topics.stream_kafka``).

Sinks are exactly-once: Spark's file sink commits each micro-batch atomically
to its metadata log, and ``foreachBatch`` outputs replace those of the same batch
(:mod:`skylane.streaming.outputs`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skylane.defaults import SCORED_TOPIC, STREAM_TRIGGER
from skylane.functions.messages import decoded_records
from skylane.modeling.training import load_model, score
from skylane.operators.reports import count_by
from skylane.schemas import FLIGHT, MESSAGE_POSITION, SCORED, SCORED_READ, names
from skylane.sources.topics import stream_to_kafka, stream_topic, write_kafka
from skylane.streaming.outputs import merge_outputs, read_batch_output, write_batch_output
from skylane.streaming.runner import drain, stop_after_batches, with_trigger
from skylane.streaming.screen import accepted, rejected, screen, vocabulary

# Columns of a scored record as the scorer publishes it.
PUBLISHED = names(SCORED)


def _messages(spark: SparkSession, topic: str | DataFrame,
              max_files_per_trigger: int | None) -> DataFrame:
    """The message stream of a job: a topic folder path, or any streaming
    DataFrame already in the message row shape (such as ``stream_kafka``)."""
    if isinstance(topic, DataFrame):
        return topic
    return stream_topic(spark, topic, max_files_per_trigger)


def _spread(messages: DataFrame) -> DataFrame:
    """The messages, dealt by their position over all cores. Spark reads a topic file of one row
    group in one task, and to decode a message costs far more than to move it."""
    cores = messages.sparkSession.sparkContext.defaultParallelism
    return messages.repartition(cores, "topic_partition", "topic_offset")


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: str | None,
               available_now: bool = False, fmt: str = "parquet") -> StreamingQuery:
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger, available_now).start()


def _batch_sink(process: Callable[[DataFrame, int], None], source: DataFrame, checkpoint: str,
                trigger: str | None, available_now: bool, out_root: str, outputs: list[str]) -> StreamingQuery:
    """Runs ``process`` on each micro-batch, and merges the ``outputs`` it writes below ``out_root``."""
    def run(batch: DataFrame, batch_id: int) -> None:
        process(batch, batch_id)
        for name in outputs:
            merge_outputs(batch.sparkSession, out_root, name, batch_id)

    writer = source.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger, available_now).start()


# --- Copy: the source, and restart recovery -----------------------------------------------

def copy_topic(spark: SparkSession, topic_path: str | DataFrame, out: str, checkpoint: str,
               trigger: str | None = STREAM_TRIGGER, max_files_per_trigger: int | None = None,
               available_now: bool = False) -> StreamingQuery:
    """Stream every message of a topic, unchanged, into a Parquet folder:
    position and value, nothing decoded or filtered."""
    stream = _messages(spark, topic_path, max_files_per_trigger).select(*MESSAGE_POSITION, "msg")
    return _file_sink(stream, out, checkpoint, trigger, available_now)


def copy_with_restart(spark: SparkSession, topic_path: str | DataFrame, out: str, checkpoint: str,
                      trigger: str | None = STREAM_TRIGGER, max_files_per_trigger: int = 1,
                      stop_after: int = 1) -> tuple[int, DataFrame]:
    """Copy a topic, stopping the query after ``stop_after`` completed
    micro-batches and restarting it from its checkpoint to the end.
    Returns the batches completed before the stop and the copied messages."""
    first = copy_topic(spark, topic_path, out, checkpoint, trigger, max_files_per_trigger)
    done = stop_after_batches(first, stop_after)
    drain(copy_topic(spark, topic_path, out, checkpoint, trigger, max_files_per_trigger))
    return done, spark.read.parquet(out)


# --- Scoring -------------------------------------------------------------------------------

def score_stream(messages: DataFrame, model) -> tuple[DataFrame, DataFrame]:
    """Screen messages and score the usable ones. Returns (scored, rejected);
    scored rows carry their position, the Flight fields, label and prediction."""
    screened = screen(messages, vocabulary(model))
    ok = accepted(screened)
    scored = score(model, ok.select(*MESSAGE_POSITION, *names(FLIGHT)))
    return scored, rejected(screened)


def scored_messages(scored: DataFrame, topic: str = SCORED_TOPIC) -> DataFrame:
    """Published form of scored rows: one JSON message per row (null fields
    left out) keeping the partition and offset of the message it answers."""
    body = scored.select(*MESSAGE_POSITION,
                         *[F.col(c) for c in PUBLISHED if c not in ("pred_dtree",)],
                         F.col("prediction").alias("pred_dtree"))
    payload = F.to_json(F.struct(*[F.col(c) for c in PUBLISHED]))
    return body.select(F.lit(topic).alias("topic"), "topic_partition", "topic_offset",
                       F.localtimestamp().alias("publish_ts"), payload.alias("msg"))


def stream_score(spark: SparkSession, topic_path: str | DataFrame, model_path: str, out: str, checkpoint: str,
                 trigger: str | None = STREAM_TRIGGER, max_files_per_trigger: int | None = None,
                 available_now: bool = False) -> StreamingQuery:
    """Score a flight topic into a Parquet folder of predictions. The model is
    loaded once, before the stream starts; unusable messages are skipped (see
    ``stream_reject_quarantine`` for where they go)."""
    model = load_model(model_path)
    scored, _ = score_stream(_spread(_messages(spark, topic_path, max_files_per_trigger)), model)
    return _file_sink(scored, out, checkpoint, trigger, available_now)


def stream_sink(spark: SparkSession, topic_path: str | DataFrame, out_topic_path: str, checkpoint: str,
                topic: str = SCORED_TOPIC, trigger: str | None = STREAM_TRIGGER,
                max_files_per_trigger: int | None = None,
                available_now: bool = False, kafka_servers: str | None = None) -> StreamingQuery:
    """Republish every decodable flight message as one unkeyed JSON message on
    an output topic folder (null fields left out), checkpointed. With
    ``kafka_servers`` they go to the Kafka topic ``topic`` instead of the folder;
    Kafka may get the messages of a repeated micro-batch twice."""
    stream = _spread(_messages(spark, topic_path, max_files_per_trigger))
    records = decoded_records(stream, FLIGHT, keep=["topic_partition", "topic_offset"])
    out = records.select(
        F.lit(topic).alias("topic"), "topic_partition", "topic_offset",
        F.localtimestamp().alias("publish_ts"),
        F.to_json(F.struct(*[F.col(c) for c in names(FLIGHT)])).alias("msg"))
    if kafka_servers:
        writer = stream_to_kafka(out, kafka_servers, topic).option("checkpointLocation", checkpoint)
        return with_trigger(writer, trigger, available_now).start()
    return _file_sink(out, out_topic_path, checkpoint, trigger, available_now)


def stream_reject_quarantine(spark: SparkSession, topic_path: str | DataFrame, model_path: str, out: str,
                             checkpoint: str, trigger: str | None = STREAM_TRIGGER,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = False) -> StreamingQuery:
    """Route messages the scorer cannot use, with their reason and unchanged
    text, to a reject folder; the stream goes on."""
    vocab = vocabulary(load_model(model_path))
    rejects = rejected(screen(_spread(_messages(spark, topic_path, max_files_per_trigger)), vocab))
    return _file_sink(rejects, out, checkpoint, trigger, available_now)


def stream_enrich(spark: SparkSession, topic_path: str | DataFrame, model_path: str, out_root: str,
                  checkpoint: str, topic: str = SCORED_TOPIC, trigger: str | None = STREAM_TRIGGER,
                  max_files_per_trigger: int | None = None,
                  available_now: bool = False, kafka_servers: str | None = None) -> StreamingQuery:
    """The streaming scorer: per micro-batch, screen and score the flight
    messages with the model (loaded once), publish the scored records to the
    ``scored`` topic folder, send rejects to ``rejects``, and report the
    messages received (``received``) and predictions by origin (``by_origin``).
    Each output is written per ``batch_id``, so a replayed batch replaces itself.
    With ``kafka_servers`` the scored records also go to the Kafka topic
    ``topic``, which may get those of a replayed batch twice."""
    model = load_model(model_path)
    vocab = vocabulary(model)

    def process(batch: DataFrame, batch_id: int) -> None:
        screened = screen(_spread(batch), vocab).persist()
        try:
            received = screened.count()
            if received == 0:
                return
            scored = score(model, accepted(screened).select(*MESSAGE_POSITION, *names(FLIGHT)))
            scored = scored.persist()
            write_batch_output(scored_messages(scored, topic), out_root, "scored", batch_id,
                               published=True)
            if kafka_servers:
                write_kafka(scored_messages(scored, topic), kafka_servers, topic)
            write_batch_output(rejected(screened), out_root, "rejects", batch_id)
            write_batch_output(spark.createDataFrame([(received,)], "n bigint"),
                               out_root, "received", batch_id)
            write_batch_output(count_by(scored.withColumnRenamed("prediction", "pred_dtree"),
                                        ["origin", "pred_dtree"], counted="pred_dtree"),
                               out_root, "by_origin", batch_id)
            scored.unpersist()
        finally:
            screened.unpersist()

    return _batch_sink(process, _messages(spark, topic_path, max_files_per_trigger),
                       checkpoint, trigger, available_now, out_root, ["scored", "rejects", "received", "by_origin"])


def read_received_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """What :func:`stream_enrich` reports of each micro-batch: messages received,
    and scored messages by origin and prediction. A batch with none scored has
    one row without origin and prediction."""
    received = read_batch_output(spark, out_root, "received", "n bigint").withColumnRenamed("n", "received")
    by_origin = read_batch_output(spark, out_root, "by_origin", "origin string, pred_dtree double, n bigint")
    return (received.join(by_origin, "batch_id", "left")
            .select("batch_id", "received", "origin", "pred_dtree", F.coalesce("n", F.lit(0)).alias("n")))


# --- Per-batch reports -----------------------------------------------------------------------

def stream_batch_counts(spark: SparkSession, topic_path: str | DataFrame, out_root: str, checkpoint: str,
                        trigger: str | None = STREAM_TRIGGER,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = False) -> StreamingQuery:
    """Messages received in each non-empty micro-batch (never a running total),
    written to ``out_root/batch_counts``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        write_batch_output(batch.agg(F.count(F.lit(1)).alias("n")), out_root, "batch_counts", batch_id)

    return _batch_sink(process, _messages(spark, topic_path, max_files_per_trigger),
                       checkpoint, trigger, available_now, out_root, ["batch_counts"])


# Group keys of the eight per-batch prediction reports.
REPORT_KEYS = {
    "predicted_totals": ["pred_dtree"],
    "predicted_by_hour": ["crsdephour", "pred_dtree"],
    "predicted_by_origin": ["origin", "pred_dtree"],
    "predicted_vs_actual": ["origin", "pred_dtree", "label"],
    "predicted_by_dest": ["dest", "pred_dtree"],
    "predicted_by_route": ["origin", "dest", "pred_dtree"],
    "predicted_by_dow": ["dofW", "pred_dtree"],
    "predicted_by_carrier": ["carrier", "pred_dtree"],
}
REPORT_SCHEMA = ("crsdephour int, origin string, dest string, dofW int, carrier string, pred_dtree double, "
                 "label double, n bigint, n_pred bigint, n_label bigint, report string")
_REPORT_COLUMNS = ["crsdephour", "origin", "dest", "dofW", "carrier", "pred_dtree", "label"]


def prediction_report_table(scored: DataFrame, reports: Sequence[str] = tuple(REPORT_KEYS)) -> DataFrame:
    """The named reports of a batch of scored records in one aggregation: a
    grouping set per report, so the batch is read and shuffled once. Each row
    names its ``report``; ``n`` counts all rows, ``n_pred`` rows with a
    prediction and ``n_label`` rows with a label."""
    grouped = [c for c in _REPORT_COLUMNS if any(c in REPORT_KEYS[report] for report in reports)]
    name = F.lit(None).cast(T.StringType())
    for report in reports:
        # grouping_id() has a bit for each column, the first one highest, set when it is not grouped.
        gid = sum(1 << i for i, c in enumerate(reversed(grouped)) if c not in REPORT_KEYS[report])
        name = F.when(F.grouping_id() == F.lit(gid), F.lit(report)).otherwise(name)
    sets = [[F.col(c) for c in REPORT_KEYS[report]] for report in reports]
    table = (scored.groupingSets(sets, *grouped)
             .agg(F.count(F.lit(1)).alias("n"), F.count("pred_dtree").alias("n_pred"),
                  F.count("label").alias("n_label"), name.alias("report")))
    types = {f.name: f.dataType for f in SCORED_READ.fields}
    return table.select(*[F.col(c) if c in grouped else F.lit(None).cast(types[c]).alias(c) for c in _REPORT_COLUMNS],
                        "n", "n_pred", "n_label", "report")


def report_from_table(table: DataFrame, report: str) -> DataFrame:
    """One report out of :func:`prediction_report_table`, in its own columns
    and order (by its keys, nulls first)."""
    keys = REPORT_KEYS[report]
    lead = [c for c in table.columns if c == "batch_id"]
    rows = table.where(F.col("report") == report)
    if report == "predicted_totals":
        out = rows.select(*lead, "pred_dtree", "n")
        order = ["pred_dtree"]
    elif report == "predicted_vs_actual":
        out = rows.select(*lead, "origin", "pred_dtree", "n_pred", "label", "n_label")
        order = ["origin", "label", "pred_dtree"]
    else:
        out = rows.select(*lead, *keys, F.col("n_pred").alias("n"))
        order = keys
    return out.orderBy(*[F.col(c).asc_nulls_first() for c in lead + order])


def prediction_reports(scored: DataFrame) -> dict[str, DataFrame]:
    """The eight reports of one batch of scored records, each as its own table."""
    table = prediction_report_table(scored)
    return {name: report_from_table(table, name) for name in REPORT_KEYS}


def stream_prediction_reports(spark: SparkSession, scored_topic_path: str | DataFrame, out_root: str,
                              checkpoint: str, trigger: str | None = STREAM_TRIGGER,
                              max_files_per_trigger: int | None = None, available_now: bool = False,
                              reports: Sequence[str] = tuple(REPORT_KEYS)) -> StreamingQuery:
    """The streaming reporter: for each micro-batch of the scored topic, decode
    the usable messages and compute the prediction ``reports`` of that batch
    alone in one aggregation, written to ``out_root/reports/batch_id=<id>``
    (read one report back with :func:`read_report`). Only fields that these
    reports need are decoded."""
    used = {"pred_dtree", "label", *(c for report in reports for c in REPORT_KEYS[report])}
    fields = T.StructType([f for f in SCORED_READ.fields if f.name in used])

    def process(batch: DataFrame, batch_id: int) -> None:
        table = prediction_report_table(decoded_records(_spread(batch), fields), reports).persist()
        try:
            if table.isEmpty():
                return
            write_batch_output(table, out_root, "reports", batch_id)
        finally:
            table.unpersist()

    return _batch_sink(process, _messages(spark, scored_topic_path, max_files_per_trigger),
                       checkpoint, trigger, available_now, out_root, ["reports"])


def read_report(spark: SparkSession, out_root: str, report: str) -> DataFrame:
    """One per-batch report of :func:`stream_prediction_reports`, all batches."""
    return report_from_table(read_batch_output(spark, out_root, "reports", REPORT_SCHEMA), report)
