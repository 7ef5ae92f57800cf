"""The delay model: numbering, vectors, cross-validation and persistence."""

import os

import pytest
from pyspark.sql import functions as F

from skylane.modeling import features as MF
from skylane.modeling import training as MT
from skylane.operators.metrics import evaluation_summary
from skylane.schemas import FLIGHT
from skylane.sources.tables import read_table
from tests.oracle import data_dir


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def trained(spark, tables):
    return MT.cross_validate(read_table(spark, tables, "flights_train"))


def test_numbering_matches_the_fitted_indexer(spark, tables):
    train = read_table(spark, tables, "flights_train")
    ours = {}
    for r in MF.index_categories(train).collect():
        ours.setdefault(r.column_name, {})[r.category_value] = int(r.category_index)
    model = MF.fit_indexer(train)
    for col, labels in zip(model.getInputCols(), model.labelsArray):
        assert {v: i for i, v in enumerate(labels)} == ours[col]


def test_numbering_ties_sort_alphabetically(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "carrier string")
    got = {r.category_value: r.category_index for r in MF.index_categories(df, ["carrier"]).collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0}
    slots = {r.category_value: r.slot for r in MF.one_hot_slots(MF.index_categories(df, ["carrier"])).collect()}
    assert slots == {"c": 0, "a": 1, "b": None}


def test_feature_vector_layout(spark, tables):
    train = read_table(spark, tables, "flights_train")
    out = MF.feature_model(train).transform(train)
    names = MF.slot_names(out)
    assert len(names) == 30
    assert names[:3] == ["carrierEnc_AA", "carrierEnc_DL", "carrierEnc_WN"]
    assert names[-5:] == ["crsdephour", "crselapsedtime", "crsarrtime", "crsdeptime", "dist"]
    assert not any("delay" in n for n in names)


def test_cross_validation_picks_the_best_depth(trained):
    assert trained.depths == [4, 5, 6]
    best = max(trained.mean_accuracies)
    assert trained.cv_accuracy == best
    assert trained.chosen_depth == min(d for d, a in zip(trained.depths, trained.mean_accuracies) if a == best)
    assert trained.tree.depth <= trained.chosen_depth


def test_importances_name_every_slot_and_sum_to_one(spark, tables, trained):
    imp = MT.feature_importances(spark, trained.model, read_table(spark, tables, "flights_train")).collect()
    assert len(imp) == 30 and all(r.importance >= 0 for r in imp)
    assert sum(r.importance for r in imp) == pytest.approx(1.0)


def test_saved_model_predicts_the_same(spark, tables, trained, scratch):
    test = read_table(spark, tables, "flights_test")
    path = MT.save_model(trained.model, os.path.join(scratch, "model"))
    before = MT.score(trained.model, test)
    after = MT.score(MT.load_model(path), test)
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_evaluation_on_the_test_file(spark, tables, trained):
    scored = MT.score(trained.model, read_table(spark, tables, "flights_test"))
    s = evaluation_summary(scored).collect()[0]
    assert s.counttotal == 5600 and s.correct + s.wrong == s.counttotal
    assert s.truep + s.truen + s.falsep + s.falsen == pytest.approx(1.0)
    recall0 = s.truep / (s.truep + s.falsen)
    recall1 = s.truen / (s.truen + s.falsep)
    assert (recall0 + recall1) / 2 >= 0.55


def test_missing_delay_is_scored_with_null_label(spark, trained, tables):
    rows = read_table(spark, tables, "flights_test").limit(3).drop("depdelay")
    out = MT.score(trained.model, rows).collect()
    assert all(r.label is None and r.prediction in (0.0, 1.0) for r in out)


def test_unseen_category_fails_unless_kept(spark, tables):
    train = read_table(spark, tables, "flights_train")
    odd = train.limit(1).withColumn("carrier", F.lit("B6"))
    strict = MF.fit_indexer(train)
    with pytest.raises(Exception):
        strict.transform(odd).collect()
    keep = MF.fit_indexer(train, handle_invalid="keep")
    assert keep.transform(odd).collect()[0].carrierIndexed == 4.0


def test_a_separable_set_is_learned_exactly(spark):
    rows = [(f"k{i}", 1 + i % 7, c, o, "ATL" if i % 2 else "BOS", 17 if o == "ORD" else 9,
             1700.0 if o == "ORD" else 900.0, 60.0 if o == "ORD" else 0.0, 1800.0, 0.0, 60.0, 100.0)
            for i, (c, o) in enumerate([(c, o) for c in ["AA", "UA"] for o in ["ORD", "DEN", "MIA"]] * 20)]
    df = spark.createDataFrame(rows, FLIGHT)
    model = MT.fit_model_stages(df, max_depth=3)
    out = model.transform(df)
    assert out.where("label != prediction").count() == 0


def test_saving_again_replaces_the_model_for_readers(spark, tables, trained, scratch):
    folder = os.path.join(scratch, "models")
    first = MT.save_model(trained.model, folder)
    refit = MT.fit_model_stages(read_table(spark, tables, "flights_train"), max_depth=2)
    second = MT.save_model(refit, folder)
    assert first != second and os.path.isdir(first)
    loaded = MT.load_model(folder)
    assert type(loaded).__name__ == "PipelineModel" and loaded.stages[-1].depth <= 2

