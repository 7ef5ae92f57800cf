"""Cleaning and keying of raw on-time rows.

All narrow transformations: filters and projections that Catalyst merges into
one scan stage and pushes into the Parquet reader where it can.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylane.defaults import CARRIERS, HUB_AIRPORTS
from skylane.functions.columns import departure_hour, flight_id, is_complete
from skylane.schemas import FLIGHT, RAW, names


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Rows with no null in any column and no NaN in a floating column.
    Empty or blank text is a value and is kept."""
    return raw.where(is_complete(raw))


def rename_columns(raw: DataFrame) -> DataFrame:
    """Raw rows under the short clean names, plus the rounded departure hour."""
    return raw.select(
        F.col("day_of_month").alias("dofM"),
        F.col("day_of_week").alias("dofW"),
        F.date_format("fl_date", "yyyy-MM-dd").alias("fldate"),
        F.col("carrier"),
        F.col("fl_num").alias("flnum"),
        F.col("origin"),
        F.col("dest"),
        departure_hour("crs_dep_time").alias("crsdephour"),
        F.col("crs_dep_time").alias("crsdeptime"),
        F.col("dep_delay_new").alias("depdelay"),
        F.col("crs_arr_time").alias("crsarrtime"),
        F.col("arr_delay_new").alias("arrdelay"),
        F.col("crs_elapsed_time").alias("crselapsedtime"),
        F.col("distance").alias("dist"),
    )


def filter_airports(df: DataFrame, airports: Sequence[str] = HUB_AIRPORTS,
                    origin: str = "origin", dest: str = "dest") -> DataFrame:
    """Rows whose origin and destination are both listed; exact, case-sensitive
    comparison without trimming, and null never matches."""
    listed = list(airports)
    return df.where(F.col(origin).isin(listed) & F.col(dest).isin(listed))


def filter_carriers(df: DataFrame, carriers: Sequence[str] = CARRIERS,
                    carrier: str = "carrier") -> DataFrame:
    """Rows flown by a listed carrier; exact comparison, null never matches."""
    return df.where(F.col(carrier).isin(list(carriers)))


def clean_raw(raw: DataFrame, airports: Sequence[str] = HUB_AIRPORTS,
              carriers: Sequence[str] = CARRIERS) -> DataFrame:
    """The first cleaning job on typed Raw rows: drop incomplete rows, add the
    hour and rename, keep the listed airports and carriers. Repeats are kept."""
    complete = drop_incomplete(raw.select(names(RAW)))
    return filter_carriers(filter_airports(rename_columns(complete), airports), carriers)


def key_clean(clean: DataFrame) -> DataFrame:
    """Clean rows as Keyed rows: the record key replaces day of month, date and
    flight number. The date is already ``yyyy-MM-dd`` text."""
    key = F.concat_ws("_", *[F.coalesce(F.col(c).cast(T.StringType()), F.lit("null"))
                             for c in ("carrier", "fldate", "origin", "dest", "flnum")])
    return clean.select(
        key.alias("_id"), "dofW", "carrier", "origin", "dest", "crsdephour",
        "crsdeptime", "depdelay", "crsarrtime", "arrdelay", "crselapsedtime", "dist")


def key_raw(raw: DataFrame, airports: Sequence[str] = HUB_AIRPORTS,
            carriers: Sequence[str] = CARRIERS) -> DataFrame:
    """Both cleaning jobs in one narrow pass over typed Raw rows."""
    return key_clean(clean_raw(raw, airports, carriers))


def with_flight_id(raw: DataFrame) -> DataFrame:
    """Raw rows with their record key ``_id``."""
    return raw.withColumn(
        "_id", flight_id("carrier", "fl_date", "origin", "dest", "fl_num"))


def conform_schema(df: DataFrame, shape: T.StructType = FLIGHT) -> DataFrame:
    """Bind a table to a record shape by column name: each shape column is
    taken by name and cast to its type, other columns are dropped. Fails when a
    shape column is missing."""
    present = set(df.columns)
    missing = [f.name for f in shape.fields if f.name not in present]
    if missing:
        raise ValueError(f"columns missing for the record shape: {', '.join(missing)}")
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
                      for f in shape.fields])


def drop_outcome_columns(df: DataFrame, outcome_columns: Sequence[str] = ("delayed", "arrdelay")
                         ) -> DataFrame:
    """The table without the arrival delay and any delay class column, so that
    no outcome but the label's source reaches the model."""
    return df.drop(*[c for c in outcome_columns if c in df.columns])


def stage_counts(raw: DataFrame, airports: Sequence[str] = HUB_AIRPORTS,
                 carriers: Sequence[str] = CARRIERS) -> DataFrame:
    """Rows read, rows complete, and complete rows kept by the airport and
    carrier filters, counted in a single pass."""
    raw = raw.select(names(RAW))
    complete = is_complete(raw)
    kept = (complete & F.col("origin").isin(list(airports)) & F.col("dest").isin(list(airports))
            & F.col("carrier").isin(list(carriers)))
    return raw.agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(complete).alias("n_complete"),
        F.count_if(kept).alias("n_kept"),
    )
