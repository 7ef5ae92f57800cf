"""Report semantics: absent groups, count(col), ordering, ties, no cut at 20."""

from skylane.operators import reports as R
from skylane.schemas import FLIGHT


def flights(spark, rows):
    full = [(f"id{i}", dow, c, o, d, h, 1700.0, dl, 1800.0, 0.0, 60.0, 100.0)
            for i, (dow, c, o, d, h, dl) in enumerate(rows)]
    return spark.createDataFrame(full, FLIGHT)


def test_long_delays_strictly_above_40_and_tie_order(spark):
    df = flights(spark, [(1, "AA", "SFO", "ORD", 17, 41.0), (1, "AA", "ORD", "SFO", 17, 40.0),
                         (1, "AA", "EWR", "SFO", 17, 90.0), (1, "AA", "BOS", "SFO", 17, 50.0),
                         (1, "AA", "BOS", "SFO", 17, 50.0)])
    got = [tuple(r) for r in R.long_delays_by_origin(df).collect()]
    assert got == [("BOS", 2), ("EWR", 1), ("SFO", 1)]


def test_delayed_by_counts_bucket_one_only(spark):
    df = flights(spark, [(1, "AA", "SFO", "ORD", 17, 40.0), (2, "AA", "SFO", "ORD", 17, 39.9),
                         (3, "UA", "ORD", "SFO", 9, None), (3, "UA", "ORD", "SFO", 9, 100.0)])
    assert [tuple(r) for r in R.delayed_by(df, "dofW").collect()] == [(1, 1.0, 1), (3, 1.0, 1)]
    status = [tuple(r) for r in R.delay_status_by_origin(df).collect()]
    assert status == [("ORD", None, 0), ("ORD", 1.0, 1), ("SFO", 0.0, 1), ("SFO", 1.0, 1)]
    balance = [tuple(r) for r in R.class_balance(df).collect()]
    assert balance == [(None, 1), (0.0, 1), (1.0, 2)]


def test_reports_return_every_group(spark):
    rows = [(1, "AA", f"A{i:02d}", "ORD", 17, 60.0) for i in range(30)]
    assert R.delayed_by(flights(spark, rows), "origin").count() == 30


def test_avg_delay_counts_zeros_and_orders_desc(spark):
    df = flights(spark, [(1, "AA", "SFO", "ORD", 17, 0.0), (1, "AA", "SFO", "ORD", 17, 30.0),
                         (2, "AA", "SFO", "ORD", 17, 15.0), (3, "AA", "SFO", "ORD", 17, 15.0)])
    assert [tuple(r) for r in R.avg_delay_by_dow(df).collect()] == [(1, 15.0), (2, 15.0), (3, 15.0)]


def test_top_origins_rank_ties_and_nulls(spark):
    from skylane.schemas import RAW
    import datetime as dt

    def raw(origin, delay):
        return (1, 1, dt.date(2024, 4, 1), "AA", "1", origin, "ORD", 1700, delay, 1800, 0.0, 60.0, 100.0)

    rows = [raw(o, 50.0) for o in ["B", "A", None, "C", "C"]] + [raw("D", float("nan")), raw("E", 40.0)]
    got = [tuple(r) for r in R.top_long_delay_origins(spark.createDataFrame(rows, RAW), k=3).collect()]
    assert got == [(1, "C", 2), (2, "A", 1), (3, "B", 1)]


def test_sort_report_breaks_ties_on_other_columns(spark):
    df = spark.createDataFrame([("b", 1), ("a", 1), ("c", 2)], "k string, n long")
    assert [tuple(r) for r in R.sort_report(df, "n", descending=True).collect()] == [
        ("c", 2), ("a", 1), ("b", 1)]
    assert [tuple(r) for r in R.preview_rows(df, 2, "k").collect()] == [("a", 1), ("b", 1)]
