"""Topic folders and streaming jobs on small made-up topics."""

import os

import pytest
from pyspark.sql import functions as F

from skylane.functions.messages import decoded_records
from skylane.modeling.training import fit_model_stages, save_model
from skylane.operators.reports import predicted_by
from skylane.schemas import FLIGHT, SCORED, SCORED_READ
from skylane.sources.topics import as_messages, publish, publish_file, read_topic
from skylane.streaming import jobs as J
from skylane.streaming import outputs
from skylane.streaming.runner import drain
from skylane.streaming.screen import screen, vocabulary

CARRIERS = ["AA", "UA", "DL", "WN"]
AIRPORTS = ["ATL", "BOS", "ORD", "SFO"]


def flight_json(i, **over):
    rec = {"_id": f"K{i}", "dofW": 1 + i % 7, "carrier": CARRIERS[i % 4], "origin": AIRPORTS[i % 4],
           "dest": AIRPORTS[(i + 1) % 4], "crsdephour": 8 + i % 12, "crsdeptime": 800.0 + 100 * (i % 12),
           "depdelay": float((i * 7) % 90), "crsarrtime": 1000.0, "arrdelay": 0.0,
           "crselapsedtime": 120.0, "dist": 500.0 + i}
    rec.update(over)
    import json
    return json.dumps({k: v for k, v in rec.items() if v is not None})


# Made-up message payloads: good flights, repeats and every kind of reject.
def payloads():
    good = [flight_json(i) for i in range(60)]
    odd = [None, "", "not json", "[" + flight_json(1) + "," + flight_json(2) + "]",
           flight_json(3)[:20], "{}", flight_json(4, carrier="B6"), flight_json(5, origin="JFK"),
           flight_json(6, depdelay=-3.0), flight_json(7, depdelay=None), flight_json(8, crsdeptime=None),
           "   " + flight_json(9) + "  ", flight_json(10)]
    return good + odd


@pytest.fixture(scope="module")
def model_path(spark, tmp_path_factory):
    from skylane.functions.messages import decoded_records as dec
    rows = spark.createDataFrame([(flight_json(i),) for i in range(400)], "msg string")
    train = dec(rows, FLIGHT)
    model = fit_model_stages(train, max_depth=3)
    return save_model(model, str(tmp_path_factory.mktemp("model") / "m"))


@pytest.fixture
def topic(spark, scratch):
    """A topic folder published in three rounds, one file each."""
    path = os.path.join(scratch, "topic")
    msgs = payloads()
    thirds = [msgs[0::3], msgs[1::3], msgs[2::3]]
    first = 0
    for chunk in thirds:
        df = spark.createDataFrame([(m,) for m in chunk], "msg string").coalesce(1)
        publish(as_messages(df, "ontime.flights", 3, first), path)
        first += 10_000
    return path


def test_offsets_unique_and_increasing_per_partition(spark, topic):
    rows = read_topic(spark, topic).collect()
    assert len(rows) == len(payloads())
    seen = {}
    for r in rows:
        assert (r.topic_partition, r.topic_offset) not in seen
        seen[(r.topic_partition, r.topic_offset)] = r
    assert sorted(r.msg for r in rows if r.msg is not None) == sorted(m for m in payloads() if m is not None)


def test_copy_gives_every_message_once(spark, topic, scratch):
    out, ckpt = os.path.join(scratch, "copy"), os.path.join(scratch, "ckpt")
    drain(J.copy_topic(spark, topic, out, ckpt, max_files_per_trigger=1, available_now=True))
    copied = spark.read.parquet(out)
    assert copied.count() == len(payloads())
    assert copied.select("topic_partition", "topic_offset").distinct().count() == len(payloads())


def test_restart_from_checkpoint_neither_repeats_nor_loses(spark, topic, scratch):
    out, ckpt = os.path.join(scratch, "copy"), os.path.join(scratch, "ckpt")
    done, copied = J.copy_with_restart(spark, topic, out, ckpt, trigger="1 second", max_files_per_trigger=1)
    assert 1 <= done < 3
    assert copied.count() == len(payloads())
    assert copied.select("topic_partition", "topic_offset").distinct().count() == len(payloads())
    assert copied.where(F.col("msg").isNull()).count() == 1


def test_batch_counts_are_per_batch(spark, topic, scratch):
    out, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    drain(J.stream_batch_counts(spark, topic, out, ckpt, max_files_per_trigger=1, available_now=True))
    rows = J.read_batch_output(spark, out, "batch_counts").orderBy("batch_id").collect()
    assert [r.batch_id for r in rows] == [0, 1, 2]
    assert sum(r.n for r in rows) == len(payloads()) and all(r.n >= 1 for r in rows)


def test_screen_reasons(spark, model_path):
    from skylane.modeling.training import load_model
    vocab = vocabulary(load_model(model_path))
    df = spark.createDataFrame([(i, m) for i, m in enumerate(payloads())], "k int, msg string")
    reasons = {r.k: r.reason for r in screen(df, vocab).collect()}
    base = 60
    assert [reasons[base + j] for j in range(13)] == [
        "null", "undecodable", "undecodable", "undecodable", "undecodable", "missing_feature",
        "unseen_category", "unseen_category", "negative_delay", None, "missing_feature", None, None]
    assert all(reasons[i] is None for i in range(60))


def test_stream_scoring_equals_batch_scoring(spark, topic, model_path, scratch):
    from skylane.modeling.training import load_model
    out, ckpt = os.path.join(scratch, "scored"), os.path.join(scratch, "ckpt")
    drain(J.stream_score(spark, topic, model_path, out, ckpt, max_files_per_trigger=1, available_now=True))
    streamed = spark.read.parquet(out)
    batch, rejects = J.score_stream(read_topic(spark, topic), load_model(model_path))
    assert streamed.count() == batch.count() == 60 + 3
    assert streamed.exceptAll(batch.select(streamed.columns)).count() == 0
    assert rejects.count() + batch.count() == len(payloads())
    no_delay = streamed.where("_id = 'K7'").collect()[0]
    assert no_delay.label is None and no_delay.prediction in (0.0, 1.0)


def test_reject_quarantine_keeps_text(spark, topic, model_path, scratch):
    out, ckpt = os.path.join(scratch, "rejects"), os.path.join(scratch, "ckpt")
    drain(J.stream_reject_quarantine(spark, topic, model_path, out, ckpt, max_files_per_trigger=1,
                                     available_now=True))
    rejects = spark.read.parquet(out)
    assert rejects.count() == 10
    assert rejects.where("reason = 'undecodable' AND msg = 'not json'").count() == 1


def test_one_topic_file_is_screened_by_several_tasks(spark, model_path, scratch):
    rows = [(i, f"made-up junk {i}") for i in range(200)]
    messages = as_messages(spark.createDataFrame(rows, "k int, msg string").coalesce(1), "t")
    publish(messages, f"{scratch}/topic")
    out, ckpt = os.path.join(scratch, "rejects"), os.path.join(scratch, "ckpt")
    drain(J.stream_reject_quarantine(spark, f"{scratch}/topic", model_path, out, ckpt, available_now=True))
    rejects = spark.read.parquet(out)
    assert sorted(r["msg"] for r in rejects.collect()) == sorted(m for _, m in rows)
    assert len(rejects.inputFiles()) > 1


def test_enrich_publishes_scored_messages(spark, topic, model_path, scratch):
    out, ckpt = os.path.join(scratch, "enrich"), os.path.join(scratch, "ckpt")
    drain(J.stream_enrich(spark, topic, model_path, out, ckpt, max_files_per_trigger=1, available_now=True))
    published = decoded_records(J.read_batch_output(spark, out, "scored"), SCORED)
    assert published.count() == 63
    assert J.read_batch_output(spark, out, "rejects").count() == 10
    assert J.read_batch_output(spark, out, "received").agg(F.sum("n")).first()[0] == len(payloads())
    by_origin = J.read_batch_output(spark, out, "by_origin").agg(F.sum("n")).first()[0]
    assert by_origin == 63
    texts = [r.msg for r in J.read_batch_output(spark, out, "scored").collect()]
    assert all('"depdelay"' not in t and '"dist"' not in t for t in texts)


def test_sink_republishes_decodable_messages(spark, topic, scratch):
    out, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    drain(J.stream_sink(spark, topic, out, ckpt, max_files_per_trigger=1, available_now=True))
    back = decoded_records(read_topic(spark, out), FLIGHT)
    source = decoded_records(read_topic(spark, topic), FLIGHT)
    assert back.count() == source.count()
    assert back.exceptAll(source).count() == 0


def test_batch_reports_sum_to_whole_table_reports(spark, topic, model_path, scratch):
    from skylane.modeling.training import load_model
    scored_topic = os.path.join(scratch, "scored-topic")
    batch, _ = J.score_stream(read_topic(spark, topic), load_model(model_path))
    publish(J.scored_messages(batch).coalesce(2), scored_topic)
    out, ckpt = os.path.join(scratch, "reports"), os.path.join(scratch, "ckpt")
    drain(J.stream_prediction_reports(spark, scored_topic, out, ckpt, max_files_per_trigger=1,
                                      available_now=True))
    per_batch = J.read_report(spark, out, "predicted_by_origin")
    assert per_batch.select("batch_id").distinct().count() == 2
    summed = per_batch.groupBy("origin", "pred_dtree").agg(F.sum("n").alias("n"))
    whole = predicted_by(decoded_records(read_topic(spark, scored_topic), SCORED_READ), "origin",
                         "pred_dtree")
    assert summed.exceptAll(whole).count() == 0 and whole.exceptAll(summed).count() == 0
    totals = J.read_report(spark, out, "predicted_totals").agg(F.sum("n")).first()[0]
    assert totals == 63
    vs = J.read_report(spark, out, "predicted_vs_actual")
    assert vs.columns == ["batch_id", "origin", "pred_dtree", "n_pred", "label", "n_label"]


def test_publish_file_sends_each_line_once(spark, scratch):
    path = os.path.join(scratch, "flights.json")
    lines = [flight_json(i) for i in range(20)] + [flight_json(0)]
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    topic = os.path.join(scratch, "t")
    sent = publish_file(spark, path, topic, "ontime.flights")
    assert sorted(r.msg for r in sent.collect()) == sorted(lines)
    again = publish_file(spark, path, topic, "ontime.flights")
    assert again.count() == 21 and read_topic(spark, topic).count() == 42


def test_enrich_restart_neither_repeats_nor_loses(spark, topic, model_path, scratch):
    from skylane.streaming.runner import stop_after_batches
    out, ckpt = os.path.join(scratch, "enrich"), os.path.join(scratch, "ckpt")
    first = J.stream_enrich(spark, topic, model_path, out, ckpt, trigger="1 second",
                            max_files_per_trigger=1)
    assert stop_after_batches(first, 1) >= 1
    drain(J.stream_enrich(spark, topic, model_path, out, ckpt, trigger="1 second",
                          max_files_per_trigger=1))
    published = J.read_batch_output(spark, out, "scored")
    assert published.count() == 63
    assert published.select("topic_partition", "topic_offset").distinct().count() == 63
    assert J.read_batch_output(spark, out, "received").agg(F.sum("n")).first()[0] == len(payloads())


def test_a_rewritten_batch_replaces_its_output_without_deleting(spark, scratch):
    root = os.path.join(scratch, "out")
    J.write_batch_output(spark.createDataFrame([(1,)], "n long"), root, "r", 0)
    J.write_batch_output(spark.createDataFrame([(1,)], "n long"), root, "r", 1)
    J.write_batch_output(spark.createDataFrame([(2,), (3,)], "n long"), root, "r", 0)
    got = sorted(tuple(r) for r in J.read_batch_output(spark, root, "r").collect())
    assert got == [(0, 2), (0, 3), (1, 1)]
    assert len(os.listdir(os.path.join(root, "r", "batch_id=0"))) == 2
    J.write_batch_output(spark.createDataFrame([(9,)], "n long"), root, "r", 1, published=True)
    assert sorted(tuple(r) for r in J.read_batch_output(spark, root, "r").collect()) == got


def test_outputs_are_merged_in_levels(spark, scratch, monkeypatch):
    monkeypatch.setattr(outputs, "MERGE_EVERY", 3)
    root, written = os.path.join(scratch, "out"), []
    for batch in range(23):
        for attempt in range(1 + (batch in (8, 14))):  # these batches are replayed after their merge
            if batch != 4:
                outputs.write_batch_output(spark.createDataFrame([(batch, attempt)], "n long, attempt_no long"), root, "r", batch)
            outputs.merge_outputs(spark, root, "r", batch)
        written += [(batch, batch, attempt)] * (batch != 4)
        if batch % 4 == 2:
            assert sorted(map(tuple, outputs.read_batch_output(spark, root, "r").collect())) == written
    single, merged = outputs.output_folders(spark, root, "r")
    assert (len(single), len(merged)) == (2, 3)  # 21 and 22, after 0-8, 9-17 and 18-20


def test_a_restart_on_an_empty_topic_ends(spark, scratch):
    topic = os.path.join(scratch, "empty")
    publish(as_messages(spark.createDataFrame([], "msg string"), "empty", 1), topic)
    done, copied = J.copy_with_restart(spark, topic, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    assert (done, copied.count()) == (0, 0)


def test_subscribe_reads_several_topic_folders(spark, scratch):
    from skylane.sources.topics import subscribe_folders
    for name, n in [("a.flights", 3), ("b.flights", 4)]:
        df = spark.createDataFrame([(f"{name}-{i}",) for i in range(n)], "msg string")
        publish(as_messages(df, name, 2), os.path.join(scratch, "topics", name))
    stream = subscribe_folders(spark, os.path.join(scratch, "topics"), "a.flights, b.flights")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    drain(stream.writeStream.format("parquet").option("path", out)
          .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    rows = spark.read.parquet(out).collect()
    assert sorted(r.topic for r in rows) == ["a.flights"] * 3 + ["b.flights"] * 4


def test_kafka_transport_says_when_the_connector_is_missing(spark):
    from skylane.sources.topics import kafka_available, stream_kafka
    if kafka_available(spark):
        pytest.skip("the Kafka connector is installed")
    with pytest.raises(RuntimeError, match="Kafka connector"):
        stream_kafka(spark, "localhost:9092", "ontime.flights")


def test_the_reporter_reads_what_the_scorer_publishes(spark, topic, model_path, scratch):
    enrich, ckpt1 = os.path.join(scratch, "enrich"), os.path.join(scratch, "ckpt1")
    drain(J.stream_enrich(spark, topic, model_path, enrich, ckpt1, max_files_per_trigger=1,
                          available_now=True))
    reports, ckpt2 = os.path.join(scratch, "reports"), os.path.join(scratch, "ckpt2")
    drain(J.stream_prediction_reports(spark, os.path.join(enrich, "scored"), reports, ckpt2,
                                      max_files_per_trigger=1, available_now=True))
    totals = J.read_report(spark, reports, "predicted_totals").agg(F.sum("n")).first()[0]
    assert totals == 63


def test_jobs_take_a_message_stream_as_well_as_a_folder(spark, topic, scratch):
    from skylane.sources.topics import stream_topic
    out, ckpt = os.path.join(scratch, "copy"), os.path.join(scratch, "ckpt")
    stream = stream_topic(spark, topic, max_files_per_trigger=1)
    done, copied = J.copy_with_restart(spark, stream, out, ckpt, trigger="1 second")
    assert done >= 1 and copied.count() == len(payloads())
