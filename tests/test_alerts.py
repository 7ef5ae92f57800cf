"""Alert thresholds, and the model that knows the delay record."""

import pytest
from pyspark.sql import functions as F

from skylane.modeling import training as MT
from skylane.plans.alerts import alert_thresholds, choose_alert_threshold, with_risk
from skylane.plans.history_model import flights_with_record, train_history_model
from skylane.sources.jsonlines import write_json_lines
from skylane.sources.tables import read_table
from tests.oracle import data_dir


def test_thresholds_count_all_flights_at_or_above_them(spark):
    rows = [(0.5, True), (0.5, False), (0.9, True), (0.1, False), (0.1, False), (0.0, True)]
    found = alert_thresholds(spark.createDataFrame(rows, "risk double, delayed boolean")).orderBy("level").collect()
    for level, (row, risk) in enumerate(zip(found, [0.9, 0.5, 0.1, 0.0]), 1):
        alerts = [late for r, late in rows if r >= risk]
        own = [late for r, late in rows if r == risk]
        assert tuple(row) == (level, risk, len(own), sum(own), len(alerts), sum(alerts) / len(alerts), sum(alerts) / 3)
    assert len(found) == 4


def test_no_delays_have_no_share_caught(spark):
    found = alert_thresholds(spark.createDataFrame([(0.5, False)], "risk double, delayed boolean")).first()
    assert found["right_share"] == 0 and found["caught_share"] is None


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_risks_are_as_high_as_delays_are_common(spark, scratch, sf):
    tables = data_dir(sf)
    test = read_table(spark, tables, "flights_test")
    model = MT.fit_model_stages(train := read_table(spark, tables, "flights_train"), MT.sample_for_training(train))
    risk, share, low, high = with_risk(model, test).agg(
        F.avg("risk"), F.avg(F.col("delayed").cast("int")), F.min("risk"), F.max("risk")).first()
    assert abs(risk - share) < 0.05 and 0 <= low <= high <= 1
    MT.save_model(model, f"{scratch}/model")
    write_json_lines(test, f"{scratch}/flights")
    rows = choose_alert_threshold(spark, f"{scratch}/flights", f"{scratch}/model").orderBy("level").collect()
    assert rows[-1]["alerts"] == test.count() and rows[-1]["caught_share"] == 1


def test_a_flight_is_one_row_with_its_record(spark):
    tables = data_dir("odd")
    flights = flights_with_record(spark, tables)
    keys = read_table(spark, tables, "flights_history").select("carrier", "flnum", "origin", "dest", "fldate").distinct()
    assert flights.count() == keys.count()
    assert flights.where("service_share IS NULL OR route_share IS NULL OR origin_share IS NULL").isEmpty()


def test_the_record_helps_to_foresee_delays(spark, scratch):
    schedule, history = train_history_model(spark, data_dir("sf0.1"), scratch).collect()
    assert (schedule["model"], history["model"]) == ("schedule", "history") and schedule[1:4] == history[1:4]
    balanced = lambda row: (row["recall_delayed"] + row["recall_ontime"]) / 2
    assert balanced(history) >= 0.6 and balanced(history) > balanced(schedule)
    assert "service_share" in MT.load_model(scratch).bestModel.stages[-2].getInputCols()
