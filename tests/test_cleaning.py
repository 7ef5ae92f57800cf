"""Cleaning and keying of raw rows, schema binding and the JSON-lines sink."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from skylane.operators import cleaning as C
from skylane.schemas import FLIGHT, KEYED, RAW
from skylane.sources.jsonlines import read_json_lines, write_and_reread, write_json_lines

# Six rows of a saved run of the cleaning job: hour, kept, delay bucket.
SAVED = [
    ((1, 7, "2017-01-01", "AA", "1678", "ATL", "LGA", 1700, 0.0, 1912, 0.0, 132.0, 762.0), 17, True),
    ((1, 6, "2017-04-01", "WN", "27", "ATL", "BOS", 1730, 61.0, 2000, 60.0, 150.0, 946.0), 17, True),
    ((1, 6, "2017-04-01", "WN", "4680", "ATL", "DEN", 1350, 0.0, 1510, 0.0, 200.0, 1199.0), 14, True),
    ((1, 6, "2017-04-01", "WN", "510", "DEN", "ATL", 1930, 39.0, 15, 38.0, 165.0, 1199.0), 19, True),
    ((1, 6, "2017-04-01", "NK", "630", "ORD", "LGA", 1759, 0.0, 2112, 0.0, 133.0, 733.0), 18, False),
    ((1, 7, "2017-01-01", "AA", "1674", "LAS", "MIA", 2159, 0.0, 533, 0.0, 274.0, 2174.0), 22, False),
]


def raw_df(spark, rows):
    fixed = [(r[0], r[1], dt.date.fromisoformat(r[2]) if r[2] else None, *r[3:]) for r in rows]
    return spark.createDataFrame(fixed, RAW)


def test_saved_rows_hour_and_filters(spark):
    raw = raw_df(spark, [r for r, _, _ in SAVED])
    hours = [r.crsdephour for r in C.rename_columns(raw).collect()]
    assert hours == [h for _, h, _ in SAVED]
    kept = {r.flnum for r in C.clean_raw(raw).collect()}
    assert kept == {r[4] for r, _, k in SAVED if k}


def test_keyed_form_of_the_sample_record(spark):
    raw = raw_df(spark, [SAVED[0][0]])
    row = C.key_raw(raw).collect()[0]
    assert row._id == "AA_2017-01-01_ATL_LGA_1678"
    assert (row.dofW, row.crsdephour, row.crsdeptime, row.crsarrtime) == (7, 17, 1700, 1912)
    assert [(f.name, f.dataType) for f in C.key_raw(raw).schema] == [(f.name, f.dataType) for f in KEYED]


def test_filters_are_exact_and_keep_repeats(spark):
    base = list(SAVED[0][0])
    rows = [tuple(base), tuple(base), tuple(base[:5] + ["atl"] + base[6:]),
            tuple(base[:5] + ["ATL "] + base[6:]), tuple(base[:5] + [None] + base[6:]),
            tuple(base[:5] + ["JFK"] + base[6:])]
    raw = raw_df(spark, rows)
    assert C.filter_airports(raw).count() == 2
    assert C.filter_airports(raw, ["ATL", "LGA", "JFK"]).count() == 3


def test_drop_incomplete_drops_null_and_nan_keeps_blank(spark):
    base = list(SAVED[0][0])
    rows = [tuple(base), tuple(base[:8] + [float("nan")] + base[9:]),
            tuple(base[:8] + [None] + base[9:]), tuple(base[:3] + [""] + base[4:])]
    assert C.drop_incomplete(raw_df(spark, rows)).count() == 2


def test_stage_counts_law(spark):
    base = list(SAVED[0][0])
    rows = [r for r, _, _ in SAVED] + [tuple(base[:8] + [None] + base[9:])]
    row = C.stage_counts(raw_df(spark, rows)).collect()[0]
    assert (row.n_raw, row.n_complete, row.n_kept) == (7, 6, 4)


def test_conform_schema_casts_and_fails_on_missing(spark):
    raw = raw_df(spark, [SAVED[0][0]])
    keyed = C.key_raw(raw).withColumn("extra", F.lit(1))
    out = C.conform_schema(keyed, FLIGHT)
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in FLIGHT]
    assert out.collect()[0].crsdeptime == 1700.0
    with pytest.raises(ValueError, match="dist"):
        C.conform_schema(keyed.drop("dist"), FLIGHT)


def test_drop_outcome_columns(spark):
    keyed = C.key_raw(raw_df(spark, [SAVED[0][0]])).withColumn("delayed", F.lit(0.0))
    assert C.drop_outcome_columns(keyed).columns == [
        "_id", "dofW", "carrier", "origin", "dest", "crsdephour", "crsdeptime", "depdelay",
        "crsarrtime", "crselapsedtime", "dist"]


def test_json_sink_round_trip_and_refuses_existing_folder(spark, scratch):
    raw = raw_df(spark, [r for r, _, _ in SAVED] * 2)
    flights = C.conform_schema(C.key_raw(raw), FLIGHT).withColumn(
        "arrdelay", F.when(F.col("dofW") == 7, None).otherwise(F.col("arrdelay")))
    path = os.path.join(scratch, "out")
    back = write_and_reread(flights, path, FLIGHT)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, flights.collect()), key=str)
    before = sorted(os.listdir(path))
    with pytest.raises(Exception):
        write_json_lines(flights, path)
    assert sorted(os.listdir(path)) == before
    text = open(os.path.join(path, [f for f in before if f.endswith(".json")][0])).read()
    assert "null" not in text  # null fields are left out


def test_json_reader_binds_by_name(spark, scratch):
    path = os.path.join(scratch, "lines.json")
    with open(path, "w") as fh:
        fh.write('{"dist": 10, "crsdeptime": 1700, "_id": "x", "Carrier": "AA"}\n')
        fh.write('[{"_id": "a"}, {"_id": "b"}]\n')
        fh.write("\n")
        fh.write('{"_id": "trunc\n')
    rows = read_json_lines(spark, path, FLIGHT).collect()
    assert len(rows) == 4
    first = [r for r in rows if r._id == "x"][0]
    assert (first.crsdeptime, first.dist, first.carrier) == (1700.0, 10.0, None)
    assert sorted(r._id for r in rows if r._id in ("a", "b")) == ["a", "b"]
