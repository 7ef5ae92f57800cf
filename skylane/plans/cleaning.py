"""Cleaning jobs: CSV export lines to cleaned and keyed flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylane.functions.columns import departure_hour, flight_id, lowercase
from skylane.operators import cleaning as C
from skylane.operators.validation import line_reasons
from skylane.schemas import CLEAN, FLIGHT, KEYED, RAW, names
from skylane.session import new_work_folder
from skylane.sources.csv import parse_raw_lines
from skylane.sources.jsonlines import write_and_reread
from skylane.sources.tables import read_table


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "ontime_raw")


def csv_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Typed rows of the CSV export lines, with their file and line number."""
    return parse_raw_lines(read_table(spark, tables, "ontime_csv"))


def csv_line_validation(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Quarantine every export line that is not a well-formed record: the lines
    are written unchanged, with their reason, to a new quarantine folder, and
    the reasons are returned from it."""
    quarantine = quarantine or new_work_folder(spark, "quarantine")
    line_reasons(read_table(spark, tables, "ontime_csv")).write.mode("errorifexists").parquet(quarantine)
    return spark.read.parquet(quarantine).select("file_name", "line_no", "reason")


def clean_flights(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """First cleaning job: parse the export lines, drop incomplete rows, add the
    hour and rename, keep hub airports and listed carriers, write JSON lines to
    a new folder; returns the folder read back."""
    out = out or new_work_folder(spark, "clean")
    raw = csv_scan(spark, tables)
    return write_and_reread(C.clean_raw(raw), out, CLEAN)


def key_flights(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Second cleaning job on typed raw rows: clean as the first job does, key
    each flight, write JSON lines to a new folder; returns the folder read back."""
    out = out or new_work_folder(spark, "keyed")
    return write_and_reread(C.key_raw(_raw(spark, tables)), out, KEYED)


def csv_to_keyed_flights(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Both cleaning jobs as one narrow pass: export lines in, keyed JSON lines out."""
    out = out or new_work_folder(spark, "keyed")
    return write_and_reread(C.key_raw(csv_scan(spark, tables)), out, KEYED)


def drop_incomplete(spark: SparkSession, tables: str) -> DataFrame:
    return C.drop_incomplete(_raw(spark, tables).select(names(RAW)))


def rename_columns(spark: SparkSession, tables: str) -> DataFrame:
    return C.rename_columns(_raw(spark, tables))


def filter_airports(spark: SparkSession, tables: str) -> DataFrame:
    return C.filter_airports(_raw(spark, tables).select(names(RAW)))


def filter_carriers(spark: SparkSession, tables: str) -> DataFrame:
    return C.filter_carriers(_raw(spark, tables).select(names(RAW)))


def departure_hours(spark: SparkSession, tables: str) -> DataFrame:
    return _raw(spark, tables).select(
        "crs_dep_time", departure_hour("crs_dep_time").alias("crsdephour"))


def flight_ids(spark: SparkSession, tables: str) -> DataFrame:
    return _raw(spark, tables).select(
        flight_id("carrier", "fl_date", "origin", "dest", "fl_num").alias("_id"))


def lowercase_carriers(spark: SparkSession, tables: str) -> DataFrame:
    return _raw(spark, tables).select("carrier", lowercase("carrier").alias("carrier_lower"))


def stage_counts(spark: SparkSession, tables: str) -> DataFrame:
    return C.stage_counts(_raw(spark, tables))


def conform_schema(spark: SparkSession, tables: str) -> DataFrame:
    return C.conform_schema(read_table(spark, tables, "flights_train"), FLIGHT)


def drop_outcome_columns(spark: SparkSession, tables: str) -> DataFrame:
    return C.drop_outcome_columns(read_table(spark, tables, "flights_train"))


# --- The same results in DuckDB SQL -------------------------------------------------

# Typed fields of every record line of ontime_csv: header (line 1) and empty
# lines dropped, one trailing CR removed, split on commas, quotes stripped.
PARSED_LINES_CTE = r"""
WITH split AS (
  SELECT file_name, line_no,
         [regexp_replace(x, '^"(.*)"$', '\1') FOR x IN string_split(regexp_replace(line, '\r$', ''), ',')] AS f
  FROM ontime_csv
  WHERE line_no > 1 AND regexp_replace(line, '\r$', '') <> ''
), parsed AS (
  SELECT file_name, line_no,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS day_of_month,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS day_of_week,
    CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(TRY_STRPTIME(f[3], '%Y-%m-%d') AS DATE) END AS fl_date,
    NULLIF(f[4], '') AS carrier,
    NULLIF(f[5], '') AS fl_num,
    NULLIF(f[6], '') AS origin,
    NULLIF(f[7], '') AS dest,
    CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS crs_dep_time,
    CASE WHEN regexp_full_match(f[9], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[9] AS DOUBLE) END AS dep_delay_new,
    CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN TRY_CAST(f[10] AS INTEGER) END AS crs_arr_time,
    CASE WHEN regexp_full_match(f[11], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[11] AS DOUBLE) END AS arr_delay_new,
    CASE WHEN regexp_full_match(f[12], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[12] AS DOUBLE) END AS crs_elapsed_time,
    CASE WHEN regexp_full_match(f[13], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[13] AS DOUBLE) END AS distance
  FROM split
)
"""

CSV_SCAN_SQL = PARSED_LINES_CTE + "SELECT * FROM parsed"

# Rows of the parsed lines kept by the first cleaning job, in Clean shape.
CLEAN_FLIGHTS_SQL = PARSED_LINES_CTE + r"""
SELECT day_of_month AS dofM, day_of_week AS dofW, strftime(fl_date, '%Y-%m-%d') AS fldate,
       carrier, fl_num AS flnum, origin, dest,
       CAST(round(crs_dep_time / 100.0) AS INTEGER) AS crsdephour,
       crs_dep_time AS crsdeptime, dep_delay_new AS depdelay, crs_arr_time AS crsarrtime,
       arr_delay_new AS arrdelay, crs_elapsed_time AS crselapsedtime, distance AS dist
FROM parsed
WHERE day_of_month IS NOT NULL AND day_of_week IS NOT NULL AND fl_date IS NOT NULL
  AND carrier IS NOT NULL AND fl_num IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
  AND crs_dep_time IS NOT NULL AND crs_arr_time IS NOT NULL
  AND dep_delay_new IS NOT NULL AND NOT isnan(dep_delay_new)
  AND arr_delay_new IS NOT NULL AND NOT isnan(arr_delay_new)
  AND crs_elapsed_time IS NOT NULL AND NOT isnan(crs_elapsed_time)
  AND distance IS NOT NULL AND NOT isnan(distance)
  AND origin IN ('ATL', 'BOS', 'DEN', 'EWR', 'IAH', 'LGA', 'MIA', 'ORD', 'SFO')
  AND dest IN ('ATL', 'BOS', 'DEN', 'EWR', 'IAH', 'LGA', 'MIA', 'ORD', 'SFO')
  AND carrier IN ('AA', 'UA', 'DL', 'WN')
"""

CSV_TO_KEYED_FLIGHTS_SQL = r"""
SELECT carrier || '_' || fldate || '_' || origin || '_' || dest || '_' || flnum AS _id,
       dofW, carrier, origin, dest, crsdephour, crsdeptime, depdelay, crsarrtime, arrdelay,
       crselapsedtime, dist
FROM (""" + CLEAN_FLIGHTS_SQL + ")"

# Validation reasons of every line after the header.
CSV_LINE_VALIDATION_SQL = r"""
WITH h AS (
  SELECT file_name, any_value(regexp_replace(line, '\r$', '')) AS header
  FROM ontime_csv WHERE line_no = 1 GROUP BY file_name
), b AS (
  SELECT c.file_name, c.line_no, regexp_replace(c.line, '\r$', '') AS t, h.header
  FROM ontime_csv c LEFT JOIN h USING (file_name)
  WHERE c.line_no > 1
), s AS (
  SELECT *, string_split(t, ',') AS f0 FROM b
), u AS (
  SELECT *, [regexp_replace(x, '^"(.*)"$', '\1') FOR x IN f0] AS f FROM s
), r AS (
  SELECT file_name, line_no,
    CASE
      WHEN t = '' THEN 'blank'
      WHEN header IS NOT NULL AND t = header THEN 'header'
      WHEN NOT (len(f0) = 13 OR (len(f0) = 14 AND f0[14] = '')) THEN 'field_count'
      WHEN (f[1] <> '' AND NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL))
        OR (f[2] <> '' AND NOT (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL))
        OR (f[3] <> '' AND NOT (regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(f[3], '%Y-%m-%d') IS NOT NULL))
        OR (f[8] <> '' AND NOT (regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL))
        OR (f[10] <> '' AND NOT (regexp_full_match(f[10], '[+-]?[0-9]+') AND TRY_CAST(f[10] AS INTEGER) IS NOT NULL))
        OR (f[9] <> '' AND NOT regexp_full_match(f[9], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
        OR (f[11] <> '' AND NOT regexp_full_match(f[11], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
        OR (f[12] <> '' AND NOT regexp_full_match(f[12], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
        OR (f[13] <> '' AND NOT regexp_full_match(f[13], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
        THEN 'bad_value'
    END AS reason
  FROM u
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

# Complete raw rows: no null, no NaN.
_COMPLETE = """
day_of_month IS NOT NULL AND day_of_week IS NOT NULL AND fl_date IS NOT NULL
AND carrier IS NOT NULL AND fl_num IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
AND crs_dep_time IS NOT NULL AND crs_arr_time IS NOT NULL
AND dep_delay_new IS NOT NULL AND NOT isnan(dep_delay_new)
AND arr_delay_new IS NOT NULL AND NOT isnan(arr_delay_new)
AND crs_elapsed_time IS NOT NULL AND NOT isnan(crs_elapsed_time)
AND distance IS NOT NULL AND NOT isnan(distance)
"""

_HUBS = "('ATL', 'BOS', 'DEN', 'EWR', 'IAH', 'LGA', 'MIA', 'ORD', 'SFO')"

DROP_INCOMPLETE_SQL = "SELECT * FROM ontime_raw WHERE" + _COMPLETE

RENAME_COLUMNS_SQL = """
SELECT day_of_month AS dofM, day_of_week AS dofW, strftime(fl_date, '%Y-%m-%d') AS fldate,
       carrier, fl_num AS flnum, origin, dest,
       CAST(round(crs_dep_time / 100.0) AS INTEGER) AS crsdephour,
       crs_dep_time AS crsdeptime, dep_delay_new AS depdelay, crs_arr_time AS crsarrtime,
       arr_delay_new AS arrdelay, crs_elapsed_time AS crselapsedtime, distance AS dist
FROM ontime_raw
"""

FILTER_AIRPORTS_SQL = f"SELECT * FROM ontime_raw WHERE origin IN {_HUBS} AND dest IN {_HUBS}"

FILTER_CARRIERS_SQL = "SELECT * FROM ontime_raw WHERE carrier IN ('AA', 'UA', 'DL', 'WN')"

DEPARTURE_HOUR_SQL = """
SELECT crs_dep_time, CAST(round(crs_dep_time / 100.0) AS INTEGER) AS crsdephour FROM ontime_raw
"""

FLIGHT_ID_SQL = """
SELECT coalesce(carrier, 'null') || '_' || coalesce(strftime(fl_date, '%Y-%m-%d'), 'null') || '_'
       || coalesce(origin, 'null') || '_' || coalesce(dest, 'null') || '_' || coalesce(fl_num, 'null') AS _id
FROM ontime_raw
"""

LOWERCASE_SQL = "SELECT carrier, lower(carrier) AS carrier_lower FROM ontime_raw"

KEY_FLIGHTS_SQL = f"""
SELECT carrier || '_' || strftime(fl_date, '%Y-%m-%d') || '_' || origin || '_' || dest || '_' || fl_num AS _id,
       day_of_week AS dofW, carrier, origin, dest,
       CAST(round(crs_dep_time / 100.0) AS INTEGER) AS crsdephour,
       crs_dep_time AS crsdeptime, dep_delay_new AS depdelay, crs_arr_time AS crsarrtime,
       arr_delay_new AS arrdelay, crs_elapsed_time AS crselapsedtime, distance AS dist
FROM ontime_raw
WHERE {_COMPLETE} AND origin IN {_HUBS} AND dest IN {_HUBS} AND carrier IN ('AA', 'UA', 'DL', 'WN')
"""

STAGE_COUNTS_SQL = f"""
SELECT count(*) AS n_raw,
       count(*) FILTER (WHERE {_COMPLETE}) AS n_complete,
       count(*) FILTER (WHERE {_COMPLETE} AND origin IN {_HUBS} AND dest IN {_HUBS}
                        AND carrier IN ('AA', 'UA', 'DL', 'WN')) AS n_kept
FROM ontime_raw
"""

CONFORM_SCHEMA_SQL = """
SELECT _id, CAST(dofW AS INTEGER) AS dofW, carrier, origin, dest, CAST(crsdephour AS INTEGER) AS crsdephour,
       CAST(crsdeptime AS DOUBLE) AS crsdeptime, CAST(depdelay AS DOUBLE) AS depdelay,
       CAST(crsarrtime AS DOUBLE) AS crsarrtime, CAST(arrdelay AS DOUBLE) AS arrdelay,
       CAST(crselapsedtime AS DOUBLE) AS crselapsedtime, CAST(dist AS DOUBLE) AS dist
FROM flights_train
"""

DROP_OUTCOME_COLUMNS_SQL = """
SELECT _id, dofW, carrier, origin, dest, crsdephour, crsdeptime, depdelay, crsarrtime,
       crselapsedtime, dist
FROM flights_train
"""
