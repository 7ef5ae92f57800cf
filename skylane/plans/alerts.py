"""From which risk on to warn of a delay: what each threshold catches, and how often it is right."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylane.defaults import DELAY_THRESHOLD, ON_TIME_FRACTION
from skylane.modeling import training as MT
from skylane.sources.jsonlines import read_json_lines


def with_risk(model, flights: DataFrame, on_time_fraction: float = ON_TIME_FRACTION) -> DataFrame:
    """Flights with ``delayed`` and ``risk``, the probability of a delay.

    The model learnt from all delayed flights but only this fraction of the others, so it sees
    delays too often; the risk is put right for that. The delay itself is hidden from the model."""
    known = flights.withColumn("delayed", F.coalesce((F.col("depdelay") >= DELAY_THRESHOLD) & ~F.isnan("depdelay"), F.lit(False)))
    scored = model.transform(known.withColumn("depdelay", F.lit(None).cast("double")))
    p = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return scored.select("_id", "delayed", (on_time_fraction * p / (on_time_fraction * p + (1 - p))).alias("risk"))


def alert_thresholds(risks: DataFrame) -> DataFrame:
    """One row for each distinct risk, the highest first: its flights, and the alerts if all flights
    with this risk or a higher one get one. A tree has one risk for each leaf, so these are few rows."""
    levels = risks.groupBy("risk").agg(F.count(F.lit(1)).alias("flights"), F.count_if("delayed").alias("delayed"))
    order = Window.orderBy(F.desc("risk"))
    caught = F.sum("delayed").over(order)
    everything = Window.partitionBy()
    return levels.select(
        F.row_number().over(order).alias("level"), "risk", "flights", "delayed", F.sum("flights").over(order).alias("alerts"),
        caught.alias("caught"), F.sum("delayed").over(everything).alias("all")).select(
        "level", "risk", "flights", "delayed", "alerts", (F.col("caught") / F.col("alerts")).alias("right_share"),
        F.when(F.col("all") > 0, F.col("caught") / F.col("all")).alias("caught_share"))


def choose_alert_threshold(spark: SparkSession, flights: str | list[str], model: str) -> DataFrame:
    """The thresholds for a saved model, measured on JSON-lines files of keyed flights that it was
    not trained on. Lines that are no flight are left out."""
    return alert_thresholds(with_risk(MT.load_model(model), read_json_lines(spark, flights).dropna("all")))
