"""Record shapes of the on-time data, as Spark schemas.

Raw      one row of a monthly CSV export (13 columns, upper-case header).
Clean    the first cleaning job's output (short names plus crsdephour).
Keyed    Clean with the record key ``_id`` instead of day, date and number.
Flight   Keyed as the model reads it: clock times are doubles.
Scored   what the stream scorer publishes.
Message  one message of a topic: its position and its text.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Upper-case header of the CSV exports, in file order.
RAW_CSV_HEADER = [
    "DAY_OF_MONTH", "DAY_OF_WEEK", "FL_DATE", "CARRIER", "FL_NUM", "ORIGIN", "DEST",
    "CRS_DEP_TIME", "DEP_DELAY_NEW", "CRS_ARR_TIME", "ARR_DELAY_NEW",
    "CRS_ELAPSED_TIME", "DISTANCE",
]

RAW = T.StructType([
    T.StructField("day_of_month", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("fl_date", T.DateType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("fl_num", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("crs_dep_time", T.IntegerType()),
    T.StructField("dep_delay_new", T.DoubleType()),
    T.StructField("crs_arr_time", T.IntegerType()),
    T.StructField("arr_delay_new", T.DoubleType()),
    T.StructField("crs_elapsed_time", T.DoubleType()),
    T.StructField("distance", T.DoubleType()),
])

CLEAN = T.StructType([
    T.StructField("dofM", T.IntegerType()),
    T.StructField("dofW", T.IntegerType()),
    T.StructField("fldate", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("flnum", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("crsdephour", T.IntegerType()),
    T.StructField("crsdeptime", T.IntegerType()),
    T.StructField("depdelay", T.DoubleType()),
    T.StructField("crsarrtime", T.IntegerType()),
    T.StructField("arrdelay", T.DoubleType()),
    T.StructField("crselapsedtime", T.DoubleType()),
    T.StructField("dist", T.DoubleType()),
])

KEYED = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("dofW", T.IntegerType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("crsdephour", T.IntegerType()),
    T.StructField("crsdeptime", T.IntegerType()),
    T.StructField("depdelay", T.DoubleType()),
    T.StructField("crsarrtime", T.IntegerType()),
    T.StructField("arrdelay", T.DoubleType()),
    T.StructField("crselapsedtime", T.DoubleType()),
    T.StructField("dist", T.DoubleType()),
])

FLIGHT = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("dofW", T.IntegerType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("crsdephour", T.IntegerType()),
    T.StructField("crsdeptime", T.DoubleType()),
    T.StructField("depdelay", T.DoubleType()),
    T.StructField("crsarrtime", T.DoubleType()),
    T.StructField("arrdelay", T.DoubleType()),
    T.StructField("crselapsedtime", T.DoubleType()),
    T.StructField("dist", T.DoubleType()),
])

SCORED = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("dofW", T.IntegerType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("crsdephour", T.IntegerType()),
    T.StructField("crsdeptime", T.DoubleType()),
    T.StructField("crsarrtime", T.DoubleType()),
    T.StructField("crselapsedtime", T.DoubleType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("pred_dtree", T.DoubleType()),
])

# Scored as the reporter reads it: the two delays are declared but never sent.
SCORED_READ = T.StructType(
    SCORED.fields[:7]
    + [T.StructField("depdelay", T.DoubleType())]
    + SCORED.fields[7:8]
    + [T.StructField("arrdelay", T.DoubleType())]
    + SCORED.fields[8:]
)

MESSAGE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("publish_ts", T.TimestampNTZType()),
    T.StructField("msg", T.StringType()),
])

MESSAGE_POSITION = ["topic", "topic_partition", "topic_offset"]


def names(schema: T.StructType) -> list[str]:
    """Column names of a shape, in order."""
    return [f.name for f in schema.fields]
