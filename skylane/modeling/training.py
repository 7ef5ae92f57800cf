"""Training, cross-validation, scoring and persistence of the delay model.

The model is one MLlib pipeline: the category indexer (fitted once on the whole
training table, outside the folds), the one-hot encoder, the delay labeller,
the feature assembler and a Gini decision tree. Cross-validation over the tree
depth uses hashed folds, so the split does not depend on partitioning; the
training rows, and the sample's assembled feature vectors, are cached while the
indexer and the ten tree fits run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import Bucketizer
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylane import storage
from skylane.defaults import (
    DELAY_SPLITS,
    DELAY_THRESHOLD,
    MAX_BINS,
    MAX_DEPTHS,
    NUMERIC_FEATURES,
    NUM_FOLDS,
    ON_TIME_FRACTION,
    SAMPLE_SEED,
)
from skylane.modeling.features import assembler, encoder, fit_indexer, slot_names
from skylane.operators.cleaning import drop_outcome_columns
from skylane.operators.reports import with_delay_class
from skylane.operators.sampling import stratified_sample, with_fold
from skylane.schemas import FLIGHT, names


#: Least rows that a task of a tree fit should count; fewer cost more in starting the task.
ROWS_PER_TASK = 50_000


def labeller(out: str = "label") -> Bucketizer:
    """Delay class as a pipeline stage: [0, 40) is 0.0, [40, inf] is 1.0."""
    return Bucketizer(splits=list(DELAY_SPLITS), inputCol="depdelay", outputCol=out)


def tree(max_depth: int = 5, max_bins: int = MAX_BINS, seed: int = SAMPLE_SEED) -> DecisionTreeClassifier:
    """Gini classification tree on ``features`` predicting ``label``."""
    return DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=max_depth,
                                  maxBins=max_bins, impurity="gini", seed=seed)


def accuracy_evaluator() -> MulticlassClassificationEvaluator:
    return MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                             metricName="accuracy")


def model_pipeline(full_train: DataFrame, max_depth: int = 5, max_bins: int = MAX_BINS,
                   handle_invalid: str = "error", numeric: Sequence[str] = NUMERIC_FEATURES
                   ) -> tuple[Pipeline, DecisionTreeClassifier]:
    """The model's stages, with the indexer fitted on the whole training table."""
    dt = tree(max_depth, max_bins)
    stages = [fit_indexer(full_train, handle_invalid=handle_invalid), encoder(), labeller(),
              assembler(numeric=numeric), dt]
    return Pipeline(stages=stages), dt


def sample_for_training(flights: DataFrame, fraction: float = ON_TIME_FRACTION,
                        seed: int = SAMPLE_SEED, numeric: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Every delayed flight and each on-time flight with probability ``fraction``,
    with its ``delayed`` class. ``numeric`` names features that are kept beside the flight's own columns."""
    labelled = with_delay_class(flights.select(*dict.fromkeys([*names(FLIGHT), *numeric])), "delayed")
    return stratified_sample(labelled, "delayed", {0.0: fraction, 1.0: 1.0}, seed)


def fit_model_stages(full_train: DataFrame, train: DataFrame | None = None,
                     max_depth: int = 5, max_bins: int = MAX_BINS) -> PipelineModel:
    """Fit indexer, encoder, labeller, assembler and tree as one reusable model."""
    pipeline, _ = model_pipeline(full_train, max_depth, max_bins)
    rows = drop_outcome_columns(train if train is not None else full_train)
    return pipeline.fit(rows)


@dataclass
class TrainedModel:
    """A cross-validated model and what was measured on the way."""
    model: CrossValidatorModel
    depths: list[int]
    mean_accuracies: list[float]
    chosen_depth: int
    n_sampled: int
    n_delayed: int

    @classmethod
    def from_model(cls, model: CrossValidatorModel, full_train: DataFrame) -> "TrainedModel":
        """The record of a loaded model: depths and mean accuracies come from the
        model; the sample counts are recomputed from the training table."""
        grid = model.getEstimatorParamMaps()
        depths = [int(v) for m in grid for p, v in m.items() if p.name == "maxDepth"]
        metrics = [float(m) for m in model.avgMetrics]
        best = max(range(len(metrics)), key=lambda i: (metrics[i], -depths[i]))
        sample = sample_for_training(full_train)
        n_sampled = sample.count()
        n_delayed = full_train.where(F.col("depdelay") >= DELAY_THRESHOLD).count()
        return cls(model, depths, metrics, depths[best], n_sampled, n_delayed)

    @property
    def cv_accuracy(self) -> float:
        return self.mean_accuracies[self.depths.index(self.chosen_depth)]

    @property
    def best(self) -> PipelineModel:
        return self.model.bestModel

    @property
    def tree(self) -> DecisionTreeClassificationModel:
        return self.model.bestModel.stages[-1]


def cross_validate(full_train: DataFrame, depths: Sequence[int] = MAX_DEPTHS,
                   folds: int = NUM_FOLDS, fraction: float = ON_TIME_FRACTION,
                   seed: int = SAMPLE_SEED, max_bins: int = MAX_BINS,
                   parallelism: int = 3, handle_invalid: str = "error",
                   numeric: Sequence[str] = NUMERIC_FEATURES) -> TrainedModel:
    """Sample, then compare tree depths by mean ``folds``-fold accuracy and refit
    the best (the smaller depth on ties) on the whole sample. ``numeric`` names the
    features beside the categories; ``handle_invalid='keep'`` lets the model score
    categories that it has not seen.

    The stages before the tree learn nothing from a fold: the indexer is fitted
    on the whole training table, the encoder only reads the indexer's category
    counts, and labeller and assembler are fixed. So the sample is labelled and
    assembled once and cached as (features, label, fold), and the folds refit
    only the tree; the result is the same as cross-validating the whole
    pipeline, without recomputing its stages for every fit. The returned model
    is the whole pipeline with the chosen tree."""
    full_train = full_train.persist(StorageLevel.MEMORY_AND_DISK)
    prepared = None
    try:
        n_delayed = full_train.where(F.col("depdelay") >= DELAY_THRESHOLD).count()
        pipeline, dt = model_pipeline(full_train, max(depths), max_bins, handle_invalid, numeric)
        sample = drop_outcome_columns(with_fold(sample_for_training(full_train, fraction, seed, numeric),
                                                folds, seed, columns=names(FLIGHT)))
        features = Pipeline(stages=pipeline.getStages()[:-1]).fit(sample)
        prepared = (features.transform(sample).select("features", "label", "fold")
                    .persist(StorageLevel.MEMORY_AND_DISK))
        n_sampled = prepared.count()
        grid = ParamGridBuilder().addGrid(dt.maxDepth, list(depths)).build()
        evaluator = accuracy_evaluator()
        tree_cv = CrossValidator(estimator=dt, estimatorParamMaps=grid, evaluator=evaluator,
                                 numFolds=folds, foldCol="fold", parallelism=parallelism,
                                 seed=seed).fit(prepared.coalesce(n_sampled // ROWS_PER_TASK + 1))
    finally:
        if prepared is not None:
            prepared.unpersist()
        full_train.unpersist()
    metrics = [float(m) for m in tree_cv.avgMetrics]
    best_model = PipelineModel(stages=[*features.stages, tree_cv.bestModel])
    model = CrossValidatorModel(best_model, avgMetrics=metrics)
    model._set(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator,
               numFolds=folds, foldCol="fold", seed=seed)
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -list(depths)[i]))
    return TrainedModel(model, list(depths), metrics, list(depths)[best], n_sampled, n_delayed)


def cv_report(spark: SparkSession, trained: TrainedModel) -> DataFrame:
    """One row per depth: mean fold accuracy and whether it was chosen."""
    rows = [(d, a, d == trained.chosen_depth) for d, a in zip(trained.depths, trained.mean_accuracies)]
    return spark.createDataFrame(rows, "max_depth int, mean_accuracy double, chosen boolean")


def training_summary(spark: SparkSession, trained: TrainedModel) -> DataFrame:
    return spark.createDataFrame(
        [(trained.chosen_depth, trained.n_sampled, trained.n_delayed, trained.cv_accuracy)],
        "max_depth int, n_sampled bigint, n_delayed bigint, cv_accuracy double")


def save_model(model, path: str) -> str:
    """Save a model as the current version in model folder ``path``, replacing
    the earlier model there for every reader: each save is a new version
    subfolder, and :func:`load_model` loads the latest one. Nothing is
    deleted. Returns the version folder."""
    spark = SparkSession.getActiveSession()
    version = f"{path.rstrip('/')}/{storage.version_name('v-')}"
    model.write().save(version)
    if spark is not None and not storage.exists(spark, f"{version}/metadata"):
        raise RuntimeError(f"model was not written to {version}")
    return version


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest complete model version in a model folder; the folder itself
    when it holds one model directly and no versions; None when it holds none."""
    versions = [v.rsplit("/metadata", 1)[0]
                for v in storage.glob(spark, f"{path.rstrip('/')}/v-*/metadata")]
    if versions:
        return versions[-1]
    return path if storage.exists(spark, f"{path.rstrip('/')}/metadata") else None


def load_model(path: str):
    """Load a saved delay model, a cross-validated model or a plain fitted
    pipeline, from a model folder (its latest version) or a version folder."""
    spark = SparkSession.builder.getOrCreate()
    target = latest_version(spark, path)
    if target is None:
        raise FileNotFoundError(f"no saved model in {path}")
    kind = CrossValidatorModel if storage.exists(spark, f"{target}/bestModel") else PipelineModel
    return kind.load(target)


def score(model, flights: DataFrame) -> DataFrame:
    """Flights with their ``label`` (null when the delay is unknown) and predicted
    class. A missing ``depdelay`` column is added as null, since the labeller
    is a stage of the model."""
    if "depdelay" not in flights.columns:
        flights = flights.withColumn("depdelay", F.lit(None).cast(T.DoubleType()))
    cols = [c for c in flights.columns if c not in ("label", "prediction")]
    out = model.transform(flights)
    return out.select(*cols, "label", "prediction")


def feature_importances(spark: SparkSession, trained_model, flights: DataFrame) -> DataFrame:
    """Name and weight of each slot of the chosen tree's feature vector; the
    names come from the vector's metadata (``carrierEnc_AA``, ..., ``dist``)."""
    best = trained_model.bestModel if isinstance(trained_model, CrossValidatorModel) else trained_model
    dt = best.stages[-1]
    features_schema = PipelineModel(stages=best.stages[:-1]).transform(flights.limit(0))
    labels = slot_names(features_schema)
    weights = dt.featureImportances.toArray().tolist()
    return spark.createDataFrame(list(zip(labels, [float(w) for w in weights])),
                                 "feature string, importance double")
