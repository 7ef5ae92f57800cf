"""Hash sampling and folds: reproducible, partition-independent, in bounds."""

import math

from pyspark.sql import functions as F

from skylane.modeling.training import sample_for_training
from skylane.operators.sampling import stratified_sample, with_fold
from skylane.sources.tables import read_table
from tests.oracle import data_dir


def test_every_row_is_drawn_independently(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"),
                                  (F.col("id") % 2).cast("double").alias("c"))
    one = stratified_sample(df, "c", {0.0: 0.3, 1.0: 1.0}, 36)
    again = stratified_sample(df, "c", {0.0: 0.3, 1.0: 1.0}, 36)
    assert one.collect() == again.collect()
    assert sorted(one.collect()) == sorted(stratified_sample(df.repartition(7, "c"), "c", {0.0: 0.3, 1.0: 1.0}, 36).collect())
    copies = spark.range(25000).select(F.lit("same").alias("k"), F.lit(0.0).alias("c"))  # more than are numbered at a time
    assert 7200 < stratified_sample(copies, "c", {0.0: 0.3}, 36).count() < 7800
    other_seed = stratified_sample(df, "c", {0.0: 0.3, 1.0: 1.0}, 37)
    assert {r.k for r in one.collect()} != {r.k for r in other_seed.collect()}


def test_training_sample_keeps_every_delayed_row_and_bounds_the_rest(spark):
    train = read_table(spark, data_dir("sf0.01"), "flights_train")
    sample = sample_for_training(train)
    n0 = train.where(F.col("depdelay") < 40).count()
    n1 = train.where(F.col("depdelay") >= 40).count()
    kept0 = sample.where(F.col("delayed") == 0.0).count()
    assert sample.where(F.col("delayed") == 1.0).count() == n1
    assert abs(kept0 - 0.29 * n0) <= 4 * math.sqrt(0.2059 * n0) + 1
    assert sample.drop("delayed").exceptAll(train).count() == 0  # every sampled row is an input row


def test_folds_cover_every_row_once(spark):
    df = spark.range(3000).select(F.col("id").cast("string").alias("k"))
    folds = with_fold(df, 3, 36).groupBy("fold").count().collect()
    assert sorted(r.fold for r in folds) == [0, 1, 2]
    assert sum(r["count"] for r in folds) == 3000
    assert all(800 < r["count"] < 1200 for r in folds)
