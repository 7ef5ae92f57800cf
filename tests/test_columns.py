"""Scalar expressions: departure hour, record key, lower case, delay class."""

import math

import pytest
from pyspark.sql import functions as F

from skylane.functions.columns import delay_class, departure_hour, flight_id, lowercase


def test_departure_hour_rounds_half_up(spark):
    df = spark.createDataFrame([(t,) for t in [49, 50, 1249, 1250, 1350, 2350, 2359, 0, None]], "t int")
    got = [r[0] for r in df.select(departure_hour("t")).collect()]
    assert got == [0, 1, 12, 13, 14, 24, 24, 0, None]


def test_flight_id_keeps_parts_and_writes_null(spark):
    df = spark.createDataFrame(
        [("AA", "2017-01-01", "ATL", "LGA", "1678"),
         ("WN", "2024-04-02", "ATL ", "bos", None),
         (None, None, "ORD", "SFO", "12")],
        "carrier string, d string, origin string, dest string, num string",
    ).withColumn("d", F.to_date("d"))
    got = [r[0] for r in df.select(flight_id("carrier", "d", "origin", "dest", "num")).collect()]
    assert got == ["AA_2017-01-01_ATL_LGA_1678", "WN_2024-04-02_ATL _bos_null", "null_null_ORD_SFO_12"]


def test_lowercase_is_unicode_and_idempotent(spark):
    df = spark.createDataFrame([("9E",), ("AA",), ("ÄB",), (None,)], "c string")
    once = [r[0] for r in df.select(lowercase("c")).collect()]
    assert once == ["9e", "aa", "äb", None]
    twice = [r[0] for r in df.select(lowercase(lowercase("c"))).collect()]
    assert twice == once


def test_delay_class_buckets(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 39.9, 40.0, 41.0, math.inf, None]], "d double")
    got = [r[0] for r in df.select(delay_class("d")).collect()]
    assert got == [0.0, 0.0, 1.0, 1.0, 1.0, None]


@pytest.mark.parametrize("bad", [-1.0, math.nan])
def test_delay_class_rejects_negative_and_nan(spark, bad):
    df = spark.createDataFrame([(bad,)], "d double")
    with pytest.raises(Exception):
        df.select(delay_class("d")).collect()


def test_delay_class_agrees_with_the_model_labeller(spark):
    from skylane.modeling.training import labeller

    df = spark.createDataFrame([(v,) for v in [0.0, 12.0, 39.999, 40.0, 300.0, None]], "depdelay double")
    ours = [r[0] for r in df.select(delay_class("depdelay")).collect()]
    theirs = [r["label"] for r in labeller().transform(df).collect()]
    assert ours == theirs
