"""Reports and metrics over the scored topic (``scored_messages``).

A message is used when it is exactly one JSON object; its fields bind by exact
name and missing ones are null. Repeated payloads count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylane.functions.messages import decoded_records
from skylane.operators import metrics as M
from skylane.operators import reports as R
from skylane.schemas import SCORED_READ
from skylane.sources.tables import read_table


def scored_records(spark: SparkSession, tables: str) -> DataFrame:
    """Decodable messages of the scored topic as typed rows."""
    return decoded_records(read_table(spark, tables, "scored_messages"), SCORED_READ)


def _predicted_by(spark: SparkSession, tables: str, keys) -> DataFrame:
    scored = scored_records(spark, tables).withColumnRenamed("pred_dtree", "prediction")
    return R.predicted_by(scored, keys)


def predicted_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    return _predicted_by(spark, tables, "crsdephour")


def predicted_by_origin(spark: SparkSession, tables: str) -> DataFrame:
    return _predicted_by(spark, tables, "origin")


def predicted_by_dest(spark: SparkSession, tables: str) -> DataFrame:
    return _predicted_by(spark, tables, "dest")


def predicted_by_route(spark: SparkSession, tables: str) -> DataFrame:
    return _predicted_by(spark, tables, ["origin", "dest"])


def predicted_by_dow(spark: SparkSession, tables: str) -> DataFrame:
    return _predicted_by(spark, tables, "dofW")


def predicted_by_carrier(spark: SparkSession, tables: str) -> DataFrame:
    return _predicted_by(spark, tables, "carrier")


def accuracy(spark: SparkSession, tables: str) -> DataFrame:
    return M.accuracy(scored_records(spark, tables), "label", "pred_dtree")


def class_totals(spark: SparkSession, tables: str) -> DataFrame:
    return M.class_totals(scored_records(spark, tables), "label", "pred_dtree")


def error_ratios(spark: SparkSession, tables: str) -> DataFrame:
    return M.error_ratios(scored_records(spark, tables), "label", "pred_dtree")


def confusion_rates(spark: SparkSession, tables: str) -> DataFrame:
    return M.confusion_rates(scored_records(spark, tables), "label", "pred_dtree")


# --- The same results in DuckDB SQL -------------------------------------------------

# Decodable scored messages, typed by field name.
SCORED_RECORDS_CTE = """
WITH s AS (
  SELECT json_extract_string(msg, '$._id') AS _id,
         TRY_CAST(json_extract(msg, '$.dofW') AS INTEGER) AS dofW,
         json_extract_string(msg, '$.carrier') AS carrier,
         json_extract_string(msg, '$.origin') AS origin,
         json_extract_string(msg, '$.dest') AS dest,
         TRY_CAST(json_extract(msg, '$.crsdephour') AS INTEGER) AS crsdephour,
         TRY_CAST(json_extract(msg, '$.label') AS DOUBLE) AS label,
         TRY_CAST(json_extract(msg, '$.pred_dtree') AS DOUBLE) AS pred_dtree
  FROM scored_messages
  WHERE msg IS NOT NULL AND json_valid(msg) AND json_type(msg) = 'OBJECT'
)
"""

PREDICTED_BY_HOUR_SQL = SCORED_RECORDS_CTE + """
SELECT crsdephour, pred_dtree AS prediction, count(pred_dtree) AS n FROM s
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

PREDICTED_BY_ORIGIN_SQL = SCORED_RECORDS_CTE + """
SELECT origin, pred_dtree AS prediction, count(pred_dtree) AS n FROM s
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

PREDICTED_BY_DEST_SQL = SCORED_RECORDS_CTE + """
SELECT dest, pred_dtree AS prediction, count(pred_dtree) AS n FROM s
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

PREDICTED_BY_ROUTE_SQL = SCORED_RECORDS_CTE + """
SELECT origin, dest, pred_dtree AS prediction, count(pred_dtree) AS n FROM s
GROUP BY 1, 2, 3 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
"""

PREDICTED_BY_DOW_SQL = SCORED_RECORDS_CTE + """
SELECT dofW, pred_dtree AS prediction, count(pred_dtree) AS n FROM s
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

PREDICTED_BY_CARRIER_SQL = SCORED_RECORDS_CTE + """
SELECT carrier, pred_dtree AS prediction, count(pred_dtree) AS n FROM s
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

ACCURACY_SQL = SCORED_RECORDS_CTE + """
SELECT CAST(count(*) FILTER (WHERE label = pred_dtree) AS DOUBLE)
       / NULLIF(count(*) FILTER (WHERE label IS NOT NULL AND pred_dtree IS NOT NULL), 0) AS accuracy
FROM s
"""

CLASS_TOTALS_SQL = SCORED_RECORDS_CTE + """
SELECT count(*) AS counttotal,
       count(*) FILTER (WHERE label = 0.0) AS label0count,
       count(*) FILTER (WHERE pred_dtree = 0.0) AS pred0count,
       count(*) FILTER (WHERE label = 1.0) AS label1count,
       count(*) FILTER (WHERE pred_dtree = 1.0) AS pred1count
FROM s
"""

ERROR_RATIOS_SQL = SCORED_RECORDS_CTE + """
SELECT count(*) FILTER (WHERE label = pred_dtree) AS correct,
       count(*) FILTER (WHERE label <> pred_dtree) AS wrong,
       CAST(count(*) FILTER (WHERE label = pred_dtree) AS DOUBLE) / NULLIF(count(*), 0) AS ratioCorrect,
       CAST(count(*) FILTER (WHERE label <> pred_dtree) AS DOUBLE) / NULLIF(count(*), 0) AS ratioWrong
FROM s
"""

CONFUSION_RATES_SQL = SCORED_RECORDS_CTE + """
SELECT CAST(count(*) FILTER (WHERE pred_dtree = 0.0 AND label = 0.0) AS DOUBLE) / NULLIF(count(*), 0) AS truep,
       CAST(count(*) FILTER (WHERE pred_dtree = 1.0 AND label = 1.0) AS DOUBLE) / NULLIF(count(*), 0) AS truen,
       CAST(count(*) FILTER (WHERE pred_dtree = 0.0 AND label = 1.0) AS DOUBLE) / NULLIF(count(*), 0) AS falsep,
       CAST(count(*) FILTER (WHERE pred_dtree = 1.0 AND label = 0.0) AS DOUBLE) / NULLIF(count(*), 0) AS falsen
FROM s
"""
