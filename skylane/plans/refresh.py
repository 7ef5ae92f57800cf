"""The monthly refresh of the delay model: train it again with newer flights, and keep the better one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.defaults import MAX_DEPTHS
from skylane.modeling import training as MT
from skylane.operators.cleaning import key_raw
from skylane.sources.csv import parse_raw_lines
from skylane.sources.jsonlines import read_json_lines, write_json_lines
from skylane.streaming.screen import vocabulary


def retrain_and_promote(spark: SparkSession, exports: DataFrame, current: str, newer: str,
                        keyed_out: str, model_dir: str) -> DataFrame:
    """Cleans the lines of a new month's exports into the new folder ``keyed_out``, trains one model
    on the JSON-lines flight files in ``current`` and one on these and ``newer`` together, and saves
    the one that is more often right on the new month as the latest in ``model_dir``.

    On a tie, or without flights to compare on, the model of ``current`` stays. Flights on a day of
    the week that ``current`` lacks are left out. One row per model says how it did."""
    write_json_lines(key_raw(parse_raw_lines(exports)), keyed_out)
    month = read_json_lines(spark, keyed_out)
    models, rows, best = {}, [], None
    for name, files in {"current": [current], "refreshed": [current, newer]}.items():
        flights = read_json_lines(spark, files)
        models[name] = MT.cross_validate(flights, MAX_DEPTHS).model
        if name == "current":
            month = month.where(F.col("dofW").cast("string").isin(vocabulary(models[name])["dofW"]))
        n, delayed, right = MT.score(models[name], month).agg(
            F.count(F.lit(1)), F.count_if(F.col("label") == 1.0), F.count_if(F.col("label") == F.col("prediction"))).first()
        rows.append((name, flights.count(), n, delayed, right, right / n if n else None))
        if best is None or right > best[1]:
            best = (name, right)
    MT.save_model(models[best[0]], model_dir)
    return spark.createDataFrame(
        [(*row, row[0] == best[0]) for row in rows],
        "model string, n_train long, n_holdout long, n_delayed long, correct long, accuracy double, promoted boolean")
