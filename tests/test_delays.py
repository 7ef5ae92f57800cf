"""Reports on where and when delays arise."""

import bisect
import datetime
import os

import pytest
from pyspark.sql import functions as F

from skylane.operators.episodes import delay_episodes
from skylane.operators.rebooking import rebook_cancelled
from skylane.plans import delays as D
from skylane.schemas import RAW
from skylane.sources.tables import read_table
from skylane.sources.topics import publish
from skylane.streaming import outputs
from skylane.streaming.board import DEPARTURE_BOARD_SQL, read_departure_board, stream_departure_board
from skylane.streaming.feedback import FORECAST_FEEDBACK_SQL, read_forecast_feedback, stream_forecast_feedback
from skylane.streaming.runner import drain
from tests.oracle import assert_same, data_dir

CASES = [
    (D.delay_episodes, D.DELAY_EPISODES_SQL),
    (D.rebook_cancelled_flights, D.REBOOK_CANCELLED_FLIGHTS_SQL),
    (D.carrier_delay_vs_expected, D.CARRIER_DELAY_VS_EXPECTED_SQL),
    (D.flight_history_features, D.FLIGHT_HISTORY_FEATURES_SQL),
]
DAY = datetime.date(2024, 5, 1)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, job, sql, sf):
    assert_same(job(spark, data_dir(sf)), data_dir(sf), sql)


def flight(origin, dest, dep, arr, delay=0.0, day=DAY):
    return (1, 3, day, "AA", "1", origin, dest, dep, delay, arr, delay, 60.0, 100.0)


def test_episodes_run_past_midnight_and_end_after_an_hour(spark):
    rows = [flight("ATL", "BOS", dep, 900, 40.0) for dep in (1000, 1100, 1100, 1201, 2350, 2400)]
    rows += [flight("ATL", "BOS", 100, 900, 99.0, DAY + datetime.timedelta(1)), flight("ATL", "BOS", 1130, 900, 39.0)]
    at = lambda h, m, d=1: datetime.datetime(2024, 5, d, h, m)
    assert sorted(map(tuple, delay_episodes(spark.createDataFrame(rows, RAW)).collect())) == [
        ("ATL", at(10, 0), at(11, 0), 2, 40.0), ("ATL", at(12, 1), at(12, 1), 1, 40.0), ("ATL", at(23, 50), at(1, 0, 2), 3, 99.0)]


def test_the_earliest_arrival_may_take_more_flights(spark):
    rows = [flight("A", "Z", 800, 900, None), flight("A", "Z", 1200, 2300), flight("A", "B", 800, 900), flight("B", "C", 945, 1000),
            flight("B", "C", 944, 950), flight("C", "Z", 1045, 1100), flight("B", "Z", 1800, 1900), flight("Z", "A", 900, 1000, None)]
    found = {r["origin"]: (r["arrival"], r["flights"]) for r in rebook_cancelled(spark.createDataFrame(rows, RAW)).collect()}
    assert found == {"A": (1100, 3), "Z": (None, None)}


def test_trips_are_searched_without_joining_flights_to_flights(spark):
    # A flight each minute from every airport to the next one.
    rows = [flight(a, b, t // 60 * 100 + t % 60, t // 60 * 100 + t % 60 + 100) for a, b in ("AB", "BC", "CD", "DE") for t in range(60, 1200)]
    found = rebook_cancelled(spark.createDataFrame(rows + [flight("A", "D", 800, 900, None), flight("A", "E", 800, 900, None)], RAW))
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r)[2:] for r in found.collect()} == {("D", 800, 1230, 3), ("E", 800, None, None)}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_percentiles_are_within_a_percent(spark, sf, scratch):
    stored = os.path.join(scratch, "summaries")
    got = D.route_delay_percentiles(spark, data_dir(sf), stored).collect()
    rows = read_table(spark, data_dir(sf), "flights_history").withColumn("period", F.explode(F.array(F.substring("fldate", 1, 7), F.substring("fldate", 1, 4))))
    delays = {tuple(r)[:3]: sorted(r["delays"]) for r in rows.groupBy("origin", "dest", "period").agg(F.collect_list("depdelay").alias("delays")).collect()}
    assert {tuple(r)[:3]: r["flights"] for r in got} == {k: len(v) for k, v in delays.items()}
    for r in got:
        values, n = delays[tuple(r)[:3]], r["flights"]
        for q, v in (0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"]):
            assert bisect.bisect_left(values, v) <= (q + 0.01) * n + 1 and bisect.bisect_right(values, v) >= (q - 0.01) * n - 1
        assert values[0] <= r["p50"] <= r["p90"] <= r["p99"] <= values[-1]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_the_board_matches_sql_however_batches_are_cut(spark, sf, scratch, monkeypatch):
    monkeypatch.setattr(outputs, "MERGE_EVERY", 2)
    topic, root = os.path.join(scratch, "topic"), os.path.join(scratch, "board")
    # In no order of time, so that older messages arrive after newer ones.
    publish(read_table(spark, data_dir(sf), "flight_messages").repartition(5, "topic_offset"), topic)
    assert read_departure_board(spark, root).count() == 0
    for _ in range(2):  # the second run finds nothing new
        drain(stream_departure_board(spark, topic, root, os.path.join(scratch, "ckpt"), max_files_per_trigger=1, available_now=True))
        assert_same(read_departure_board(spark, root), data_dir(sf), DEPARTURE_BOARD_SQL)


@pytest.mark.parametrize("files", [1, 4])
def test_forecasts_meet_their_outcomes_however_batches_are_cut(spark, files, scratch):
    topic, out = os.path.join(scratch, "topic"), os.path.join(scratch, "out")
    messages = read_table(spark, data_dir("sf0.01"), "scored_history")
    for month in range(5, 13):  # one file after the other, as time goes by
        publish(messages.where(F.month("publish_ts") == month).coalesce(1), topic)
    drain(stream_forecast_feedback(spark, topic, out, os.path.join(scratch, "ckpt"), max_files_per_trigger=files, available_now=True))
    assert spark.read.parquet(out).where("outcome_ts IS NULL").count() > 0
    assert_same(read_forecast_feedback(spark, topic, out), data_dir("sf0.01"), FORECAST_FEEDBACK_SQL)
