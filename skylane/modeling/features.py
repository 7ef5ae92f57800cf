"""Model features: category numbering, one-hot blocks and the feature vector."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylane.defaults import CATEGORICAL_COLUMNS, FEATURE_BLOCKS, NUMERIC_FEATURES


def category_counts(df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Rows per (column_name, category_value), values as text. One pass with
    partial aggregation; the result has one row per distinct category."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(T.StringType()).alias("category_value"))
        for c in columns]))
    return (df.select(pairs.alias("p")).select("p.*")
            .where(F.col("category_value").isNotNull())
            .groupBy("column_name", "category_value").agg(F.count(F.lit(1)).alias("n")))


def index_categories(df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Category numbering of each column: 0, 1, 2... by count descending, ties
    by ascending text, as the model's indexer numbers them. The window only
    spans one column's distinct values."""
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("category_value").asc())
    return (category_counts(df, columns)
            .withColumn("category_index", (F.row_number().over(w) - 1).cast(T.DoubleType()))
            .select("column_name", "category_value", "category_index", "n"))


def one_hot_slots(numbering: DataFrame) -> DataFrame:
    """One-hot slot of each numbered category: k categories get k-1 slots and
    the last category (number k-1) none, so its vector is all zeros."""
    k = F.max("category_index").over(Window.partitionBy("column_name")) + 1
    return (numbering.withColumn("k", k.cast(T.IntegerType()))
            .select("column_name", "category_value",
                    F.when(F.col("category_index") < F.col("k") - 1,
                           F.col("category_index").cast(T.IntegerType())).alias("slot"),
                    (F.col("k") - 1).alias("width")))


def fit_indexer(df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS,
                handle_invalid: str = "error") -> StringIndexerModel:
    """Fit one multi-column indexer (one pass) on ``df``: most frequent first,
    ties alphabetical. ``handle_invalid='keep'`` maps unseen values to an extra
    index instead of failing."""
    return StringIndexer(inputCols=list(columns), outputCols=[f"{c}Indexed" for c in columns],
                         stringOrderType="frequencyDesc", handleInvalid=handle_invalid).fit(df)


def encoder(columns: Sequence[str] = CATEGORICAL_COLUMNS) -> OneHotEncoder:
    """One-hot encoder of the indexed columns, dropping the last category."""
    return OneHotEncoder(inputCols=[f"{c}Indexed" for c in columns],
                         outputCols=[f"{c}Enc" for c in columns], dropLast=True)


def assembler(blocks: Sequence[str] = FEATURE_BLOCKS,
              numeric: Sequence[str] = NUMERIC_FEATURES) -> VectorAssembler:
    """Feature vector: the one-hot blocks, then the numeric schedule columns."""
    return VectorAssembler(inputCols=[*blocks, *numeric], outputCol="features")


def feature_model(train: DataFrame) -> PipelineModel:
    """Indexer, encoder and assembler fitted on the whole training table."""
    indexer = fit_indexer(train)
    indexed = indexer.transform(train)
    enc = encoder().fit(indexed)
    return PipelineModel(stages=[indexer, enc, assembler()])


def assemble_features(train: DataFrame, flights: DataFrame | None = None) -> DataFrame:
    """Each flight's feature vector as an array of doubles, numbered on ``train``."""
    model = feature_model(train)
    out = model.transform(flights if flights is not None else train)
    return out.select("_id", vector_to_array("features").alias("features"))


def slot_names(df: DataFrame, column: str = "features") -> list[str]:
    """Names of the slots of an assembled vector column, from its metadata:
    ``carrierEnc_AA`` for a one-hot slot, the column name for a numeric one."""
    attrs = df.schema[column].metadata["ml_attr"]["attrs"]
    named = {}
    for group in attrs.values():
        for a in group:
            named[a["idx"]] = a["name"]
    return [named[i] for i in range(len(named))]
