"""Screening of flight messages before scoring.

A message the model cannot use would fail the scorer, and with a checkpoint
it would fail again on every restart. Each message therefore gets the first
reason that applies, or none when it can be scored:

``null``             the message is null
``undecodable``      not exactly one JSON object (empty, not JSON, truncated, array)
``missing_feature``  a model input field is absent, null or not a number (NaN)
``unseen_category``  carrier, origin, dest or day of week the model never saw
``negative_delay``   a departure delay below 0 (the delay buckets start at 0)
``invalid_delay``    a departure delay that is not a number (NaN)
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylane.functions.messages import single_record
from skylane.schemas import FLIGHT, MESSAGE_POSITION, names

FEATURE_FIELDS = ("dofW", "carrier", "origin", "dest", "crsdephour", "crsdeptime",
                  "crsarrtime", "crselapsedtime", "dist")


def vocabulary(model) -> dict[str, list[str]]:
    """Category values the model's indexer knows, per input column."""
    best = model.bestModel if isinstance(model, CrossValidatorModel) else model
    stages = best.stages if isinstance(best, PipelineModel) else [best]
    for stage in stages:
        if isinstance(stage, StringIndexerModel):
            return {c: list(labels) for c, labels in zip(stage.getInputCols(), stage.labelsArray)}
    raise ValueError("the model has no category indexer")


def _reason(msg: Column, record: Column, vocab: dict[str, list[str]]) -> Column:
    numbers = {f.name for f in FLIGHT.fields if isinstance(f.dataType, T.DoubleType)}
    missing = reduce(lambda a, b: a | b, [
        record[f].isNull() | (F.isnan(record[f]) if f in numbers else F.lit(False)) for f in FEATURE_FIELDS])
    unseen = reduce(lambda a, b: a | b, [
        ~record[c].cast(T.StringType()).isin(values) for c, values in vocab.items()])
    delay = record["depdelay"]
    return (F.when(msg.isNull(), "null")
            .when(record.isNull(), "undecodable")
            .when(missing, "missing_feature")
            .when(unseen, "unseen_category")
            .when(delay < 0, "negative_delay")
            .when(F.isnan(delay), "invalid_delay"))


def screen(messages: DataFrame, vocab: dict[str, list[str]], msg: str = "msg") -> DataFrame:
    """Each message with its own columns (position, text), ``reason`` (null
    when it can be scored) and the typed Flight fields. Works on a stream or a
    batch."""
    keep = [c for c in messages.columns if c not in names(FLIGHT)]
    parsed, record = single_record(messages, F.col(msg), FLIGHT, keep), F.col("_record")
    # Reason and fields leave as one record through ``inline``: a filter on the
    # reason then stays above the parse instead of re-parsing the message.
    judged = F.struct(_reason(F.col(msg), record, vocab).alias("reason"),
                      *[record[f.name].alias(f.name) for f in FLIGHT.fields])
    return parsed.select(*keep, F.inline(F.array(judged)))


def accepted(screened: DataFrame) -> DataFrame:
    return screened.where(F.col("reason").isNull()).drop("reason")


def rejected(screened: DataFrame) -> DataFrame:
    """Rejected messages with their position, reason and unchanged text."""
    cols = [c for c in [*MESSAGE_POSITION, "reason", "msg"] if c in screened.columns]
    return screened.where(F.col("reason").isNotNull()).select(*cols)
