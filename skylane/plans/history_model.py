"""Does the recent delay record of an airport, route and service help to foresee delays?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.defaults import DELAY_THRESHOLD, MAX_DEPTHS, NUMERIC_FEATURES
from skylane.functions.columns import flight_id
from skylane.modeling import training as MT
from skylane.plans.delays import flight_history_features
from skylane.plans.history import SERVICE
from skylane.schemas import FLIGHT
from skylane.session import new_work_folder
from skylane.sources.tables import read_table

SHARES = ("origin_share", "route_share", "service_share")


def flights_with_record(spark: SparkSession, tables: str) -> DataFrame:
    """One row per flight: the columns that the delay model takes, the delay shares of the four weeks
    before, and the ``month``. A service without a record has its route's share, a route its
    airport's, and an airport none at all 0."""
    key = [*SERVICE, "fldate"]
    schedule = [f.name for f in FLIGHT.fields if f.name not in ("_id", "depdelay", "arrdelay", *key)]
    # The fields of one row, not the least of each column.
    plan = read_table(spark, tables, "flights_history").groupBy(*key).agg(F.min(F.struct(*schedule)).alias("plan"))
    record = flight_history_features(spark, tables)
    known = record.join(plan, key).select(
        *key, "plan.*", (F.col("label") * DELAY_THRESHOLD).alias("depdelay"), F.lit(None).alias("arrdelay"),
        *[F.coalesce(*SHARES[i::-1], F.lit(0.0)).alias(share) for i, share in enumerate(SHARES)])
    return known.withColumn("_id", flight_id("carrier", F.to_date("fldate"), "origin", "dest", "flnum")).select(
        *[F.col(f.name).cast(f.dataType) for f in FLIGHT.fields], *SHARES, F.substring("fldate", 1, 7).alias("month"))


def train_history_model(spark: SparkSession, tables: str, model_dir: str | None = None) -> DataFrame:
    """Trains the delay model twice on all months but the last, on the schedule alone and with the
    delay record, and shows how many flights of the last month each gets right. The second is
    saved as the latest model in ``model_dir``."""
    folder = new_work_folder(spark, "flights-with-record")
    flights_with_record(spark, tables).write.parquet(folder)
    flights = spark.read.parquet(folder)
    last = flights.agg(F.max("month")).first()[0]
    train, holdout = flights.where(F.col("month") < last), flights.where(F.col("month") == last)
    n_train, rows = train.count(), []
    for name, numeric in {"schedule": NUMERIC_FEATURES, "history": (*NUMERIC_FEATURES, *SHARES)}.items():
        model = MT.cross_validate(train, MAX_DEPTHS, handle_invalid="keep", numeric=numeric).model
        right = lambda label: F.avg(F.when(F.col("label") == label, (F.col("prediction") == label).cast("double")))
        found = MT.score(model, holdout).agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1.0), right(1.0), right(0.0)).first()
        rows.append((name, n_train, *found))
    MT.save_model(model, model_dir or new_work_folder(spark, "history-model"))
    return spark.createDataFrame(rows, "model string, n_train long, n_holdout long, n_delayed long, recall_delayed double, recall_ontime double")
