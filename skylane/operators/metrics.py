"""Prediction metrics in a single aggregation pass.

Rows with a null label or prediction stay in the total but in no class or
cell. Ratios divide by the total and are null, not an error, on empty input.
Class 0 (on time) is the positive class of the confusion rates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _counts(label: Column, pred: Column) -> dict[str, Column]:
    return {
        "counttotal": F.count(F.lit(1)),
        "label0count": F.count_if(label == 0.0),
        "pred0count": F.count_if(pred == 0.0),
        "label1count": F.count_if(label == 1.0),
        "pred1count": F.count_if(pred == 1.0),
        "correct": F.count_if(label == pred),
        "wrong": F.count_if(label != pred),
        "both": F.count_if(label.isNotNull() & pred.isNotNull()),
        "c00": F.count_if((pred == 0.0) & (label == 0.0)),
        "c11": F.count_if((pred == 1.0) & (label == 1.0)),
        "c01": F.count_if((pred == 0.0) & (label == 1.0)),
        "c10": F.count_if((pred == 1.0) & (label == 0.0)),
    }


def _ratio(num: str, den: str) -> Column:
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def evaluation_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """All counts of the metrics, one row, one pass."""
    counts = _counts(F.col(label), F.col(prediction))
    return df.agg(*[c.alias(k) for k, c in counts.items()])


def class_totals(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return evaluation_counts(df, label, prediction).select(
        "counttotal", "label0count", "pred0count", "label1count", "pred1count")


def error_ratios(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return evaluation_counts(df, label, prediction).select(
        "correct", "wrong", _ratio("correct", "counttotal").alias("ratioCorrect"),
        _ratio("wrong", "counttotal").alias("ratioWrong"))


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of rows with both values present whose prediction equals the label."""
    return evaluation_counts(df, label, prediction).select(
        _ratio("correct", "both").alias("accuracy"))


def confusion_rates(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """truep (pred 0, label 0), truen (1, 1), falsep (0, 1), falsen (1, 0), each
    over all rows."""
    return evaluation_counts(df, label, prediction).select(
        _ratio("c00", "counttotal").alias("truep"),
        _ratio("c11", "counttotal").alias("truen"),
        _ratio("c01", "counttotal").alias("falsep"),
        _ratio("c10", "counttotal").alias("falsen"))


def evaluation_summary(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Class totals, error ratios, accuracy and confusion rates in one row."""
    return evaluation_counts(df, label, prediction).select(
        "counttotal", "label0count", "pred0count", "label1count", "pred1count",
        "correct", "wrong",
        _ratio("correct", "counttotal").alias("ratioCorrect"),
        _ratio("wrong", "counttotal").alias("ratioWrong"),
        _ratio("correct", "both").alias("accuracy"),
        _ratio("c00", "counttotal").alias("truep"),
        _ratio("c11", "counttotal").alias("truen"),
        _ratio("c01", "counttotal").alias("falsep"),
        _ratio("c10", "counttotal").alias("falsen"))
