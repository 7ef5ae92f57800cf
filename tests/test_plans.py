"""Physical plans: filters and columns reach the Parquet scan, reports
aggregate before the shuffle, top-k stays a top-k, and the CSV parsing stays
inside generated code."""

from pyspark.sql import functions as F

from skylane.operators import cleaning as C
from skylane.operators import reports as R
from skylane.plans import cleaning as PC
from skylane.plans import evaluation as PE
from skylane.plans import reports as PR
from skylane.sources.tables import read_table
from skylane.streaming.jobs import prediction_report_table
from tests.oracle import data_dir


def plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def final_plan(df) -> str:
    """The plan adaptive execution ran, without the initial plan it started from."""
    df.collect()
    return plan(df).split("== Initial Plan ==")[0]


def test_report_reads_two_columns_with_the_filter_pushed(spark):
    p = plan(PR.long_delays_by_origin(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<origin:string,depdelay:double>" in p
    assert "GreaterThan(depdelay,40.0)" in p
    assert "partial_count" in p


def test_cleaning_filters_reach_the_scan_and_do_not_shuffle(spark):
    df = C.key_raw(read_table(spark, data_dir("sf0.001"), "ontime_raw"))
    p = plan(df)
    assert "In(carrier, [AA,DL,UA,WN])" in p and "In(origin," in p and "IsNotNull(dep_delay_new)" in p
    assert "Exchange" not in p


def test_top_k_is_taken_per_partition(spark):
    p = final_plan(PR.top_long_delay_origins(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in p


def test_each_csv_line_is_parsed_once(spark):
    df = C.clean_raw(PC.csv_scan(spark, data_dir("sf0.001")))
    p = plan(df)
    assert p.count("split(") == 1  # the completeness filter does not re-parse the line
    assert p.index("isnotnull(day_of_month") < p.index("Generate inline")
    lines = [line.strip() for line in p.splitlines()]
    operators = [line for line in lines if line.lstrip("+- :").startswith(("Project", "Filter", "*("))]
    assert operators and all("*(" in line for line in operators), operators


def test_eight_batch_reports_are_one_aggregation(spark):
    scored = spark.createDataFrame(
        [(17, "ORD", "SFO", 5, "AA", 1.0, 0.0), (9, "ATL", "BOS", 1, "UA", 0.0, None)],
        "crsdephour int, origin string, dest string, dofW int, carrier string, "
        "pred_dtree double, label double")
    table = prediction_report_table(scored)
    p = final_plan(table)
    assert "Expand" in p
    assert p.count("Exchange hashpartitioning") == 1
    assert table.select("report").distinct().count() == 8


def test_delay_reports_sort_only_aggregated_rows(spark):
    df = R.delayed_by(read_table(spark, data_dir("sf0.001"), "flights_train"), ["origin", "dest"])
    p = final_plan(df)
    assert p.index("HashAggregate") < p.index("Sort") or "rangepartitioning" in p
    assert df.where(F.col("n") <= 0).count() == 0


def test_each_message_is_parsed_once(spark):
    from skylane.functions.messages import decoded_records
    from skylane.schemas import FLIGHT
    from skylane.streaming.screen import accepted, rejected, screen

    messages = read_table(spark, data_dir("sf0.001"), "flight_messages")
    vocab = {"carrier": ["AA"], "origin": ["ATL"], "dest": ["ORD"], "dofW": ["1"]}
    for df in [decoded_records(messages, FLIGHT), accepted(screen(messages, vocab)),
               rejected(screen(messages, vocab)), PE.predicted_by_route(spark, data_dir("sf0.001"))]:
        assert plan(df).count("from_json(") == 1


def test_delay_reports_filter_in_the_scan(spark):
    flights = read_table(spark, data_dir("sf0.01"), "flights_train")
    assert "GreaterThanOrEqual(depdelay,40.0)" in plan(R.delayed_by(flights, "dest"))
