"""The command line runs a job over a table folder."""

import os

from skylane.__main__ import JOBS, main
from skylane.modeling.training import fit_model_stages, save_model
from skylane.plans.cleaning import KEY_FLIGHTS_SQL
from skylane.schemas import KEYED, RAW_CSV_HEADER, names
from skylane.sources.archive import read_archive
from skylane.sources.jsonlines import read_json_lines
from skylane.sources.tables import read_table
from skylane.sources.topics import publish
from skylane.streaming import jobs
from skylane.streaming.jobs import read_batch_output
from skylane.streaming.runner import drain
from tests.oracle import assert_same, data_dir


def test_list_names_the_jobs(capsys):
    assert main(["list"]) == 0
    assert "key_flights" in capsys.readouterr().out.split()


def test_a_job_writes_its_result(spark, scratch):
    out = os.path.join(scratch, "report")
    assert main(["long_delays_by_origin", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["origin", "n"]
    assert set(JOBS) >= {"train_delay_model", "evaluate_delay_model", "clean_flights"}


def test_exports_become_keyed_flights_and_flights_a_model_that_scores_a_stream(spark, scratch):
    at = lambda name: os.path.join(scratch, name)
    tables = data_dir("sf0.001")
    read_table(spark, tables, "ontime_raw").toDF(*RAW_CSV_HEADER).write.option("header", True).csv(at("exports"))
    assert main(["key_files", at("exports"), "--out", at("keyed"), "--show", "1"]) == 0
    keyed = read_json_lines(spark, at("keyed"))
    assert_same(keyed.select(names(KEYED)), tables, KEY_FLIGHTS_SQL)
    assert main(["train_files", at("keyed"), "--out", at("model")]) == 0
    assert main(["evaluate_files", at("keyed"), "--model", at("model"), "--out", at("evaluation")]) == 0
    summary = spark.read.parquet(at("evaluation")).first()
    assert summary["counttotal"] == keyed.count() and summary["correct"] + summary["wrong"] == summary["counttotal"]
    assert main(["choose_alert_threshold", at("keyed"), "--model", at("model"), "--out", at("thresholds")]) == 0
    assert spark.read.parquet(at("thresholds")).agg({"flights": "sum"}).first()[0] == keyed.count()
    for _ in range(2):
        assert main(["archive_files", at("exports"), "--out", at("archive"), "--show", "1"]) == 0
    assert read_archive(spark, at("archive")).count() == keyed.distinct().count()
    publish(read_table(spark, tables, "flight_messages"), at("topic"))
    assert main(["stream_enrich", at("topic"), "--model", at("model"), "--out", at("scored"),
                 "--checkpoint", at("checkpoint"), "--once"]) == 0
    received = read_batch_output(spark, at("scored"), "received").agg({"n": "sum"}).first()[0]
    assert received == read_table(spark, tables, "flight_messages").count()
    assert read_batch_output(spark, at("scored"), "scored").count() > 0


def test_lines_are_published_and_read_back(spark, scratch):
    lines = ['{"_id":"a"}', "not JSON", " {} "]
    spark.createDataFrame([(x,) for x in lines], "line string").write.text(os.path.join(scratch, "lines"))
    topic, out = os.path.join(scratch, "flights.new"), os.path.join(scratch, "out")
    for _ in range(2):
        assert main(["publish_lines", os.path.join(scratch, "lines"), "--out", topic]) == 0
    assert main(["read_messages", topic, "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert sorted(r["msg"] for r in rows) == sorted(2 * lines)
    assert {r["topic"] for r in rows} == {"flights.new"} and len({r["topic_offset"] for r in rows}) == 6


def test_scored_flights_are_published_to_kafka_too(spark, scratch, monkeypatch):
    # No broker here: what would be sent is counted instead.
    sent = []
    monkeypatch.setattr(jobs, "write_kafka", lambda messages, servers, topic: sent.append((messages.count(), servers, topic)))
    flights = read_table(spark, data_dir("sf0.001"), "flights_train")
    model = save_model(fit_model_stages(flights, max_depth=2), os.path.join(scratch, "model"))
    publish(read_table(spark, data_dir("sf0.001"), "flight_messages"), os.path.join(scratch, "topic"))
    drain(jobs.stream_enrich(spark, os.path.join(scratch, "topic"), model, os.path.join(scratch, "out"),
                             os.path.join(scratch, "checkpoint"), available_now=True, kafka_servers="broker:9092"))
    assert [x[1:] for x in sent] == [("broker:9092", "ontime.scored")]
    assert sent[0][0] == read_batch_output(spark, os.path.join(scratch, "out"), "scored").count()
