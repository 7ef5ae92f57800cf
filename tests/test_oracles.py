"""Each job with a SQL statement of its result agrees with DuckDB on the tables."""

import pytest

from skylane.plans import cleaning as PC
from skylane.plans import evaluation as PE
from skylane.plans import messages as PMS
from skylane.plans import model as PM
from skylane.plans import reports as PR
from tests.oracle import assert_same, data_dir

CASES = [
    (PC.csv_scan, PC.CSV_SCAN_SQL),
    (PC.clean_flights, PC.CLEAN_FLIGHTS_SQL),
    (PC.csv_to_keyed_flights, PC.CSV_TO_KEYED_FLIGHTS_SQL),
    (PC.csv_line_validation, PC.CSV_LINE_VALIDATION_SQL),
    (PC.key_flights, PC.KEY_FLIGHTS_SQL),
    (PC.drop_incomplete, PC.DROP_INCOMPLETE_SQL),
    (PC.rename_columns, PC.RENAME_COLUMNS_SQL),
    (PC.filter_airports, PC.FILTER_AIRPORTS_SQL),
    (PC.filter_carriers, PC.FILTER_CARRIERS_SQL),
    (PC.departure_hours, PC.DEPARTURE_HOUR_SQL),
    (PC.flight_ids, PC.FLIGHT_ID_SQL),
    (PC.lowercase_carriers, PC.LOWERCASE_SQL),
    (PC.stage_counts, PC.STAGE_COUNTS_SQL),
    (PC.conform_schema, PC.CONFORM_SCHEMA_SQL),
    (PC.drop_outcome_columns, PC.DROP_OUTCOME_COLUMNS_SQL),
    (PR.avg_delay_by_dow, PR.AVG_DELAY_BY_DOW_SQL),
    (PR.long_delays_by_origin, PR.LONG_DELAYS_BY_ORIGIN_SQL),
    (PR.top_long_delay_origins, PR.TOP_LONG_DELAY_ORIGINS_SQL),
    (PR.class_balance, PR.CLASS_BALANCE_SQL),
    (PR.delay_status_by_origin, PR.DELAY_STATUS_BY_ORIGIN_SQL),
    (PR.delayed_by_dest, PR.DELAYED_BY_DEST_SQL),
    (PR.delayed_by_route, PR.DELAYED_BY_ROUTE_SQL),
    (PR.delayed_by_dow, PR.DELAYED_BY_DOW_SQL),
    (PR.delayed_by_hour, PR.DELAYED_BY_HOUR_SQL),
    (PR.delayed_by_carrier, PR.DELAYED_BY_CARRIER_SQL),
    (PR.delay_rate_by_origin_hour, PR.DELAY_RATE_BY_ORIGIN_HOUR_SQL),
    (PR.filter_delayed, PR.FILTER_DELAYED_SQL),
    (PR.bucketize_delay, PR.BUCKETIZE_DELAY_SQL),
    (PR.sql_over_view, PR.SQL_OVER_VIEW_SQL),
    (PR.sort_report, PR.SORT_REPORT_SQL),
    (PE.predicted_by_hour, PE.PREDICTED_BY_HOUR_SQL),
    (PE.predicted_by_origin, PE.PREDICTED_BY_ORIGIN_SQL),
    (PE.predicted_by_dest, PE.PREDICTED_BY_DEST_SQL),
    (PE.predicted_by_route, PE.PREDICTED_BY_ROUTE_SQL),
    (PE.predicted_by_dow, PE.PREDICTED_BY_DOW_SQL),
    (PE.predicted_by_carrier, PE.PREDICTED_BY_CARRIER_SQL),
    (PE.accuracy, PE.ACCURACY_SQL),
    (PE.class_totals, PE.CLASS_TOTALS_SQL),
    (PE.error_ratios, PE.ERROR_RATIOS_SQL),
    (PE.confusion_rates, PE.CONFUSION_RATES_SQL),
    (PMS.decode_json, PMS.DECODE_JSON_SQL),
    (PMS.json_sink, PMS.JSON_SINK_SQL),
    (PMS.drain_topic, PMS.DRAIN_TOPIC_SQL),
    (PM.index_categories, PM.INDEX_CATEGORIES_SQL),
    (PM.one_hot_encode, PM.ONE_HOT_ENCODE_SQL),
    (PM.assemble_features, PM.ASSEMBLE_FEATURES_SQL),
]

ORDERED = {PR.avg_delay_by_dow, PR.delay_rate_by_origin_hour, PR.long_delays_by_origin, PR.top_long_delay_origins,
           PR.delayed_by_dest, PR.delayed_by_route, PR.delayed_by_dow, PR.delayed_by_hour,
           PR.delayed_by_carrier, PR.delay_status_by_origin, PR.class_balance, PR.sort_report,
           PE.predicted_by_hour, PE.predicted_by_origin, PE.predicted_by_dest,
           PE.predicted_by_route, PE.predicted_by_dow, PE.predicted_by_carrier}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, sf):
    folder = data_dir(sf)
    assert_same(job(spark, folder), folder, sql, ordered=job in ORDERED)
