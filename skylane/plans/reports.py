"""Delay reports over the training flights and the raw month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylane.operators import reports as R
from skylane.operators.views import sql_over_view as run_sql_over_view
from skylane.sources.tables import read_table


def _train(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "flights_train")


def avg_delay_by_dow(spark: SparkSession, tables: str) -> DataFrame:
    return R.avg_delay_by_dow(_train(spark, tables))


def long_delays_by_origin(spark: SparkSession, tables: str) -> DataFrame:
    return R.long_delays_by_origin(_train(spark, tables))


def top_long_delay_origins(spark: SparkSession, tables: str) -> DataFrame:
    return R.top_long_delay_origins(read_table(spark, tables, "ontime_raw"), k=20)


def class_balance(spark: SparkSession, tables: str) -> DataFrame:
    return R.class_balance(_train(spark, tables))


def delay_status_by_origin(spark: SparkSession, tables: str) -> DataFrame:
    return R.delay_status_by_origin(_train(spark, tables))


def delayed_by_dest(spark: SparkSession, tables: str) -> DataFrame:
    return R.delayed_by(_train(spark, tables), "dest")


def delayed_by_route(spark: SparkSession, tables: str) -> DataFrame:
    return R.delayed_by(_train(spark, tables), ["origin", "dest"])


def delayed_by_dow(spark: SparkSession, tables: str) -> DataFrame:
    return R.delayed_by(_train(spark, tables), "dofW")


def delayed_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    return R.delayed_by(_train(spark, tables), "crsdephour")


def delayed_by_carrier(spark: SparkSession, tables: str) -> DataFrame:
    return R.delayed_by(_train(spark, tables), "carrier")


def delay_rate_by_origin_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Share of training departures 40 or more minutes late per origin and
    scheduled hour: where and when delays concentrate (evening hubs)."""
    return R.delay_rate_by(_train(spark, tables), ["origin", "crsdephour"])


def filter_delayed(spark: SparkSession, tables: str) -> DataFrame:
    return R.filter_delayed(_train(spark, tables))


def bucketize_delay(spark: SparkSession, tables: str) -> DataFrame:
    return R.bucketize_delay(_train(spark, tables))


def sort_report(spark: SparkSession, tables: str) -> DataFrame:
    """The route report of delayed training flights sorted by its count,
    highest first, ties on the route."""
    return R.sort_report(R.delayed_by(_train(spark, tables), ["origin", "dest"]), "n", descending=True)


def preview_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The first 20 training flights in key order, for inspection."""
    return R.preview_rows(_train(spark, tables), 20, ["_id"])


EVENING_FLIGHTS = """
SELECT carrier, count(*) AS evening_flights, max(depdelay) AS longest_delay
FROM flights WHERE crsdephour >= 17 GROUP BY carrier
"""


def sql_over_view(spark: SparkSession, tables: str, cache: bool = False) -> DataFrame:
    """Training flights named ``flights`` and queried in SQL: how many flights each
    carrier has from 17 h on, and the longest delay among them."""
    return run_sql_over_view(_train(spark, tables), "flights", EVENING_FLIGHTS, cache=cache)


# --- The same results in DuckDB SQL -------------------------------------------------

AVG_DELAY_BY_DOW_SQL = """
SELECT dofW, avg(depdelay) AS avgdelay FROM flights_train GROUP BY dofW ORDER BY avgdelay DESC, dofW
"""

LONG_DELAYS_BY_ORIGIN_SQL = """
SELECT origin, count(depdelay) AS n FROM flights_train WHERE depdelay > 40
GROUP BY origin ORDER BY n DESC, origin
"""

TOP_LONG_DELAY_ORIGINS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, origin ASC NULLS LAST) AS INTEGER) AS rank, origin, n
FROM (SELECT origin, count(*) AS n FROM ontime_raw
      WHERE dep_delay_new IS NOT NULL AND NOT isnan(dep_delay_new) AND dep_delay_new > 40
      GROUP BY origin)
ORDER BY n DESC, origin ASC NULLS LAST
LIMIT 20
"""

_DELAYED = "CASE WHEN depdelay IS NULL THEN NULL WHEN depdelay < 40 THEN 0.0 ELSE 1.0 END"

CLASS_BALANCE_SQL = f"""
SELECT {_DELAYED} AS delayed, count(*) AS n FROM flights_train GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

DELAY_STATUS_BY_ORIGIN_SQL = f"""
SELECT origin, delayed, count(delayed) AS n
FROM (SELECT origin, {_DELAYED} AS delayed FROM flights_train)
GROUP BY origin, delayed ORDER BY origin NULLS FIRST, delayed NULLS FIRST
"""

DELAYED_BY_DEST_SQL = """
SELECT dest, 1.0 AS delayed, count(*) AS n FROM flights_train WHERE depdelay >= 40
GROUP BY dest ORDER BY dest NULLS FIRST
"""

DELAYED_BY_ROUTE_SQL = """
SELECT origin, dest, 1.0 AS delayed, count(*) AS n FROM flights_train WHERE depdelay >= 40
GROUP BY origin, dest ORDER BY origin NULLS FIRST, dest NULLS FIRST
"""

DELAYED_BY_DOW_SQL = """
SELECT dofW, 1.0 AS delayed, count(*) AS n FROM flights_train WHERE depdelay >= 40
GROUP BY dofW ORDER BY dofW NULLS FIRST
"""

DELAYED_BY_HOUR_SQL = """
SELECT crsdephour, 1.0 AS delayed, count(*) AS n FROM flights_train WHERE depdelay >= 40
GROUP BY crsdephour ORDER BY crsdephour NULLS FIRST
"""

DELAYED_BY_CARRIER_SQL = """
SELECT carrier, 1.0 AS delayed, count(*) AS n FROM flights_train WHERE depdelay >= 40
GROUP BY carrier ORDER BY carrier NULLS FIRST
"""

FILTER_DELAYED_SQL = "SELECT * FROM flights_train WHERE depdelay >= 40"

BUCKETIZE_DELAY_SQL = f"SELECT _id, depdelay, {_DELAYED} AS delayed FROM flights_train"

SQL_OVER_VIEW_SQL = EVENING_FLIGHTS.replace("flights WHERE", "flights_train WHERE")

SORT_REPORT_SQL = """
SELECT origin, dest, 1.0 AS delayed, count(*) AS n FROM flights_train WHERE depdelay >= 40
GROUP BY origin, dest ORDER BY n DESC, origin, dest
"""

DELAY_RATE_BY_ORIGIN_HOUR_SQL = """
SELECT origin, crsdephour, count(*) AS n, count(*) FILTER (WHERE depdelay >= 40) AS n_delayed,
       CAST(count(*) FILTER (WHERE depdelay >= 40) AS DOUBLE) / count(*) AS delay_rate
FROM flights_train GROUP BY origin, crsdephour ORDER BY origin NULLS FIRST, crsdephour NULLS FIRST
"""
