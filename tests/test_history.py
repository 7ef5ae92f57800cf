"""Reports over months of flights and predictions, the flight store, and the model refresh."""

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from skylane.modeling.training import load_model
from skylane.operators import connections
from skylane.operators.connections import missed_connections
from skylane.plans import history as H
from skylane.plans.refresh import retrain_and_promote
from skylane.schemas import MESSAGE, RAW
from skylane.sources.jsonlines import read_json_lines, write_json_lines
from skylane.sources.tables import read_table
from skylane.sources.topics import publish
from skylane.streaming import outputs
from skylane.streaming.runner import drain
from skylane.streaming.store import FLIGHT_STORE_SQL, read_flight_store, stream_flight_store
from tests.oracle import assert_same, data_dir

CASES = [
    (H.chronic_late_services, H.CHRONIC_LATE_SERVICES_SQL),
    (H.match_predictions_to_outcomes, H.MATCH_PREDICTIONS_TO_OUTCOMES_SQL),
    (H.model_drift_by_week, H.MODEL_DRIFT_BY_WEEK_SQL),
    (H.missed_connections_by_hub, H.MISSED_CONNECTIONS_BY_HUB_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, job, sql, sf):
    assert_same(job(spark, data_dir(sf)), data_dir(sf), sql, ordered=job is H.model_drift_by_week)


def test_connections_at_the_edges_of_their_time(spark):
    day = datetime.date(2024, 5, 1)

    def flight(num, origin, dest, dep, arr, late=0.0):
        return (1, 3, day, "AA", num, origin, dest, dep, 0.0, arr, late, 60.0, 100.0)

    rows = [flight("1", "BOS", "ATL", 1200, 1350, 46.0), flight("1", "BOS", "ATL", 1200, 1350, 46.0),
            flight("2", "ATL", "MIA", 1435, 1600), flight("3", "ATL", "MIA", 1436, 1600), flight("4", "ATL", "MIA", 1650, 1800),
            flight("5", "ATL", "MIA", 1434, 1600), flight("6", "ATL", "MIA", 1651, 1800), flight("7", "ATL", "BOS", 1500, 1700)]
    found = missed_connections(spark.createDataFrame(rows, RAW)).collect()
    # Numbers 2, 3 and 4 are 45, 46 and 180 minutes behind; 46 minutes of delay break only the first.
    assert [tuple(r) for r in found] == [("ATL", 3, 1, pytest.approx(1 / 3))]


def test_more_flights_are_counted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(connections, "FLIGHTS_PER_TASK", 100)
    found = missed_connections(read_table(spark, data_dir("sf0.01"), "ontime_raw"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    # 30,000 flights; no shuffle comes between their repetitions and the minutes of a route.
    assert "301), REPARTITION_BY_NUM" in plan
    assert_same(found, data_dir("sf0.01"), H.MISSED_CONNECTIONS_BY_HUB_SQL)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_flight_store_matches_sql_however_batches_are_cut(spark, sf, scratch, monkeypatch):
    monkeypatch.setattr(outputs, "MERGE_EVERY", 2)
    topic, root = os.path.join(scratch, "topic"), os.path.join(scratch, "store")
    # In no order of time, so that older messages arrive after newer ones.
    publish(read_table(spark, data_dir(sf), "scored_history").repartition(5, "topic_offset"), topic)
    run = lambda: drain(stream_flight_store(spark, topic, root, os.path.join(scratch, "ckpt"),
                                            max_files_per_trigger=1, available_now=True))
    assert read_flight_store(spark, root).count() == 0
    run()
    assert_same(read_flight_store(spark, root), data_dir(sf), FLIGHT_STORE_SQL)
    run()
    assert_same(read_flight_store(spark, root), data_dir(sf), FLIGHT_STORE_SQL)


def test_a_newer_record_replaces_all_fields(spark, scratch):
    def message(minute, **fields):
        return ("scored", 0, minute, datetime.datetime(2024, 5, 1, 0, minute), json.dumps(fields))

    topic, root, ckpt = (os.path.join(scratch, x) for x in ("topic", "store", "ckpt"))
    for rows in ([message(5, _id="a", carrier="AA")], [message(3, _id="a", carrier="UA", origin="ATL"), message(4, carrier="DL")]):
        publish(spark.createDataFrame(rows, MESSAGE), topic)
        drain(stream_flight_store(spark, topic, root, ckpt, available_now=True))
    assert [(r._id, r.carrier, r.origin) for r in read_flight_store(spark, root).collect()] == [("a", "AA", None)]


def test_refresh_keeps_the_better_model(spark, scratch):
    folder = data_dir("sf0.001")
    current, newer, month, models = (os.path.join(scratch, x) for x in ("current", "newer", "month", "models"))
    write_json_lines(read_table(spark, folder, "flights_train"), current)
    write_json_lines(read_table(spark, folder, "flights_test"), newer)
    rows = {r.model: r for r in retrain_and_promote(
        spark, read_table(spark, folder, "ontime_csv"), current, newer, month, models).collect()}
    old, new = rows["current"], rows["refreshed"]
    assert (old.n_holdout, old.n_delayed) == (new.n_holdout, new.n_delayed)
    assert new.promoted == (new.correct > old.correct) and old.promoted != new.promoted
    assert new.n_train == old.n_train + read_table(spark, folder, "flights_test").count()
    kept = load_model(models).transform(read_json_lines(spark, month).where(F.col("dofW").isNotNull()))
    assert kept.where("prediction = label").count() == max(old.correct, new.correct)
