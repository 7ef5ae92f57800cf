"""An archive of keyed flights, stored by month, into which corrected and re-sent flights are merged.

Each load writes the months that it changes anew, below a folder of its own:
``<archive>/load=<time>/month=<yyyy-MM>``. Readers take of each month the newest finished load. So a
load that breaks off changes nothing, one that is repeated changes nothing more, the files of
other months stay as they are, and whoever is reading keeps the files they started with.
Earlier versions of a month are never deleted here.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylane import storage
from skylane.schemas import FLIGHT, names

STORED = T.StructType([*FLIGHT.fields, T.StructField("month", T.StringType()), T.StructField("load", T.StringType())])


def flight_month(key: str = "_id") -> Column:
    """The month, as yyyy-MM, of the date in a flight's key; null without a date."""
    return F.nullif(F.regexp_extract(key, r"_(\d{4}-\d{2})-\d{2}_", 1), F.lit(""))


def _newest(spark: SparkSession, archive: str) -> dict[str, str]:
    """The folder that holds each stored month now, by the folder's name (``month=<yyyy-MM>``)."""
    months = {}
    for done in storage.glob(spark, f"{archive}/load=*/_SUCCESS"):
        for folder in storage.glob(spark, f"{done.removesuffix('/_SUCCESS')}/month=*"):
            months[folder.rsplit("/", 1)[1]] = folder
    return months


def _read(spark: SparkSession, archive: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], STORED).drop("load")
    return spark.read.schema(STORED).option("basePath", archive).parquet(*folders).drop("load")


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """All stored flights, with their ``month``."""
    archive = archive.rstrip("/")
    return _read(spark, archive, list(_newest(spark, archive).values()))


def write_months(flights: DataFrame, archive: str) -> None:
    """Stores flights as they are, repeats included, in place of the months that they belong to."""
    dated = flights.select(*[F.col(f.name).cast(f.dataType) for f in FLIGHT.fields], flight_month().alias("month"))
    # Rebalancing gives a small month one file and splits a large one.
    dated.hint("rebalance", "month").write.partitionBy("month").parquet(
        f"{archive.rstrip('/')}/{storage.version_name('load=')}")


def merge_flights(flights: DataFrame, archive: str) -> None:
    """Puts flights in the place of all stored ones with the same ``_id``.

    Flights that are equal in all columns enter once; different ones with the same ``_id`` all enter.
    Equal keys have equal months, so only the months of the new flights are read and written."""
    spark, archive = flights.sparkSession, archive.rstrip("/")
    new = flights.select(*[F.col(f.name).cast(f.dataType) for f in FLIGHT.fields]).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One short text for each month.
        months = {f"month={r['month']}" for r in new.select(flight_month().alias("month")).distinct().collect()}
        if months:
            stored = _read(spark, archive, [f for m, f in _newest(spark, archive).items() if m in months])
            write_months(stored.select(names(FLIGHT)).join(new.select("_id"), "_id", "left_anti").unionByName(new), archive)
    finally:
        new.unpersist()
