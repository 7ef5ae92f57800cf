"""Metrics over (prediction, label) pairs."""

import pytest

from skylane.operators import metrics as M


def pairs(spark, counts):
    rows = [(float(p), float(l) if l is not None else None)
            for (p, l), n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "prediction double, label double")


def test_confusion_rates_take_class_zero_as_positive(spark):
    df = pairs(spark, {(0, 0): 4, (1, 1): 3, (0, 1): 2, (1, 0): 1})
    r = M.confusion_rates(df).collect()[0]
    assert (r.truep, r.truen, r.falsep, r.falsen) == pytest.approx((0.4, 0.3, 0.2, 0.1))
    s = M.evaluation_summary(df).collect()[0]
    assert (s.counttotal, s.correct, s.wrong) == (10, 7, 3)
    assert s.accuracy == pytest.approx(0.7) and s.ratioWrong == pytest.approx(0.3)
    assert (s.label0count, s.pred0count, s.label1count, s.pred1count) == (5, 6, 5, 4)


def test_null_labels_stay_in_the_total_only(spark):
    df = pairs(spark, {(0, 0): 2, (1, None): 2})
    t = M.class_totals(df).collect()[0]
    assert (t.counttotal, t.label0count, t.label1count, t.pred1count) == (4, 2, 0, 2)
    e = M.error_ratios(df).collect()[0]
    assert (e.correct, e.wrong, e.ratioCorrect) == (2, 0, 0.5)
    assert M.accuracy(df).collect()[0].accuracy == 1.0


def test_empty_input_gives_zero_counts_and_null_ratios(spark):
    df = spark.createDataFrame([], "prediction double, label double")
    s = M.evaluation_summary(df).collect()[0]
    assert (s.counttotal, s.correct, s.wrong) == (0, 0, 0)
    assert (s.ratioCorrect, s.accuracy, s.truep) == (None, None, None)
