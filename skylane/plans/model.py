"""Model jobs: features, sampling, training, cross-validation, scoring,
persistence and evaluation of the delay model."""

from __future__ import annotations

import hashlib


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane import __version__
from skylane.defaults import MAX_BINS, MAX_DEPTHS, NUM_FOLDS, ON_TIME_FRACTION, SAMPLE_SEED
from skylane.modeling import features as MF
from skylane.modeling import training as MT
from skylane.operators import metrics as M
from skylane.operators.reports import count_by
from skylane.schemas import FLIGHT, names
from skylane.session import checkpoint_root, new_work_folder
from skylane.sources.tables import read_table, table_fingerprint, table_path

def _train(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "flights_train")


def _test(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "flights_test")


def model_folder(spark: SparkSession, tables: str) -> str:
    """Where the delay model of a training table is kept: a folder below the
    shared checkpoint folder named after the table's files (paths, sizes and
    change times) and the training recipe (library version and parameters),
    so a changed table or recipe never reuses an older model."""
    stamp = table_fingerprint(spark, table_path(tables, "flights_train"))
    recipe = hashlib.sha1(repr((__version__, MAX_DEPTHS, NUM_FOLDS, ON_TIME_FRACTION, SAMPLE_SEED,
                                MAX_BINS)).encode()).hexdigest()[:8]
    return f"{checkpoint_root(spark)}/skylane-models/delay-{stamp}-{recipe}"


def train_and_save(spark: SparkSession, tables: str, model_dir: str | None = None
                   ) -> tuple[MT.TrainedModel, str]:
    """Cross-validate on the training table and save the model as the model
    folder's current version (replacing the earlier one for every reader)."""
    trained = MT.cross_validate(_train(spark, tables), MAX_DEPTHS)
    path = MT.save_model(trained.model, model_dir or model_folder(spark, tables))
    return trained, path


def saved_model(spark: SparkSession, tables: str) -> str:
    """Folder of the saved delay model of the tables' training flights; the
    training job runs first when no model has been saved for them yet."""
    folder = model_folder(spark, tables)
    if MT.latest_version(spark, folder) is None:
        train_and_save(spark, tables, folder)
    return folder


def trained_model(spark: SparkSession, tables: str) -> MT.TrainedModel:
    """The saved cross-validated model with its cross-validation results."""
    model = MT.load_model(saved_model(spark, tables))
    return MT.TrainedModel.from_model(model, _train(spark, tables))


def index_categories(spark: SparkSession, tables: str) -> DataFrame:
    return MF.index_categories(_train(spark, tables))


def one_hot_encode(spark: SparkSession, tables: str) -> DataFrame:
    return MF.one_hot_slots(MF.index_categories(_train(spark, tables)))


def assemble_features(spark: SparkSession, tables: str) -> DataFrame:
    return MF.assemble_features(_train(spark, tables))


def stratified_sample(spark: SparkSession, tables: str) -> DataFrame:
    return MT.sample_for_training(_train(spark, tables))


def sampled_class_balance(spark: SparkSession, tables: str) -> DataFrame:
    return count_by(MT.sample_for_training(_train(spark, tables)), "delayed")


def train_tree(spark: SparkSession, tables: str, max_depth: int = 5) -> DataFrame:
    """A tree fitted on the sampled training flights' feature vectors: its
    depth, size and accuracy on the rows it was fitted on."""
    full = _train(spark, tables)
    feats = MF.feature_model(full)
    rows = MT.labeller().transform(feats.transform(MT.sample_for_training(full)))
    model = MT.tree(max_depth).fit(rows)
    acc = M.accuracy(model.transform(rows)).first()["accuracy"]
    return spark.createDataFrame([(model.depth, model.numNodes, model.numFeatures, acc)],
                                 "depth int, num_nodes int, num_features int, train_accuracy double")


def fit_model_stages(spark: SparkSession, tables: str, max_depth: int = 5) -> DataFrame:
    """Fit the five stages as one model on the sampled training flights; one
    row per fitted stage, in order."""
    full = _train(spark, tables)
    model = MT.fit_model_stages(full, MT.sample_for_training(full), max_depth)
    rows = [(i, type(s).__name__, s.uid) for i, s in enumerate(model.stages)]
    return spark.createDataFrame(rows, "stage int, kind string, uid string")


def cross_validate(spark: SparkSession, tables: str) -> DataFrame:
    trained = MT.cross_validate(_train(spark, tables), MAX_DEPTHS)
    return MT.cv_report(spark, trained)


def train_delay_model(spark: SparkSession, tables: str, model_dir: str | None = None) -> DataFrame:
    """Training job: sample, cross-validate depths 4-6 on 3 folds, refit the
    best on the whole sample and save the model folder (overwriting)."""
    trained, _ = train_and_save(spark, tables, model_dir)
    return MT.training_summary(spark, trained)


def save_model(spark: SparkSession, tables: str, model_dir: str | None = None) -> DataFrame:
    """Save the cross-validated model to a model folder; the folder and the
    chosen depth."""
    trained = trained_model(spark, tables)
    path = MT.save_model(trained.model, model_dir or new_work_folder(spark, "model"))
    return spark.createDataFrame([(path, trained.chosen_depth)], "model_path string, max_depth int")


def score_batch(spark: SparkSession, tables: str) -> DataFrame:
    return MT.score(MT.load_model(saved_model(spark, tables)), _test(spark, tables))


def load_model(spark: SparkSession, tables: str) -> DataFrame:
    """Load the saved model folder once and score the test flights with it."""
    loaded = MT.load_model(saved_model(spark, tables))
    return MT.score(loaded, _test(spark, tables))


def feature_importances(spark: SparkSession, tables: str) -> DataFrame:
    return MT.feature_importances(spark, MT.load_model(saved_model(spark, tables)),
                                  _train(spark, tables))


def project_scored(spark: SparkSession, tables: str) -> DataFrame:
    """Scored test flights in the published shape: prediction as pred_dtree,
    no delays and no distance."""
    scored = MT.score(MT.load_model(saved_model(spark, tables)), _test(spark, tables))
    return scored.select("_id", "dofW", "carrier", "origin", "dest", "crsdephour", "crsdeptime",
                         "crsarrtime", "crselapsedtime", "label",
                         F.col("prediction").alias("pred_dtree"))


def evaluate_delay_model(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluation job: load the saved model, score every test flight, report
    class totals, error ratios, accuracy and confusion rates in one row."""
    scored = MT.score(MT.load_model(saved_model(spark, tables)),
                      _test(spark, tables).select(names(FLIGHT)))
    return M.evaluation_summary(scored)


# --- The same results in DuckDB SQL -------------------------------------------------

INDEX_CATEGORIES_SQL = """
WITH v AS (
  SELECT 'carrier' AS column_name, carrier AS category_value FROM flights_train
  UNION ALL SELECT 'origin', origin FROM flights_train
  UNION ALL SELECT 'dest', dest FROM flights_train
  UNION ALL SELECT 'dofW', CAST(dofW AS VARCHAR) FROM flights_train
), c AS (
  SELECT column_name, category_value, count(*) AS n FROM v
  WHERE category_value IS NOT NULL GROUP BY 1, 2
)
SELECT column_name, category_value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category_value) - 1 AS DOUBLE)
         AS category_index,
       n
FROM c
"""

ONE_HOT_ENCODE_SQL = """
WITH i AS (""" + INDEX_CATEGORIES_SQL + """)
SELECT column_name, category_value,
       CASE WHEN category_index < max(category_index) OVER (PARTITION BY column_name)
            THEN CAST(category_index AS INTEGER) END AS slot,
       CAST(max(category_index) OVER (PARTITION BY column_name) AS INTEGER) AS width
FROM i
"""

# Feature vector of every training flight: one-hot blocks (carrier, dest,
# origin, dofW; the last-numbered value of a block is all zeros), then the five
# numeric columns.
ASSEMBLE_FEATURES_SQL = """
WITH i AS (""" + INDEX_CATEGORIES_SQL + """),
k AS (SELECT column_name, CAST(max(category_index) AS INTEGER) AS width FROM i GROUP BY column_name),
t AS (
  SELECT f._id, f.crsdephour, f.crselapsedtime, f.crsarrtime, f.crsdeptime, f.dist,
         CAST(ic.category_index AS INTEGER) AS c, CAST(id.category_index AS INTEGER) AS d,
         CAST(io.category_index AS INTEGER) AS o, CAST(iw.category_index AS INTEGER) AS w
  FROM flights_train f
  JOIN i ic ON ic.column_name = 'carrier' AND ic.category_value = f.carrier
  JOIN i id ON id.column_name = 'dest' AND id.category_value = f.dest
  JOIN i io ON io.column_name = 'origin' AND io.category_value = f.origin
  JOIN i iw ON iw.column_name = 'dofW' AND iw.category_value = CAST(f.dofW AS VARCHAR)
)
SELECT _id,
       list_concat(
         [CASE WHEN x = c THEN 1.0 ELSE 0.0 END FOR x IN range((SELECT width FROM k WHERE column_name = 'carrier'))],
         [CASE WHEN x = d THEN 1.0 ELSE 0.0 END FOR x IN range((SELECT width FROM k WHERE column_name = 'dest'))],
         [CASE WHEN x = o THEN 1.0 ELSE 0.0 END FOR x IN range((SELECT width FROM k WHERE column_name = 'origin'))],
         [CASE WHEN x = w THEN 1.0 ELSE 0.0 END FOR x IN range((SELECT width FROM k WHERE column_name = 'dofW'))],
         [CAST(crsdephour AS DOUBLE), crselapsedtime, crsarrtime, crsdeptime, dist]
       ) AS features
FROM t
"""
