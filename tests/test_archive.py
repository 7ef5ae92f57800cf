"""The archive of flights by month."""

import os

from skylane.schemas import FLIGHT, names
from skylane.sources.archive import merge_flights, read_archive, write_months


def _flights(spark, *rows):
    """Made-up flights: key and departure delay; all else is the same."""
    return spark.createDataFrame([(key, 1, "AA", "ATL", "ORD", 9, 900.0, delay, 1000.0, 0.0, 60.0, 600.0) for key, delay in rows], FLIGHT)


def _files(folder):
    return {os.path.join(at, f) for at, _, files in os.walk(folder) for f in files}


def _rows(spark, folder):
    return sorted((r["month"] or "", r["_id"], r["depdelay"]) for r in read_archive(spark, folder).collect())


def test_new_flights_replace_stored_ones_and_a_repeated_load_changes_nothing(spark, scratch):
    march, april, may = "AA_2024-03-01_ATL_ORD_1", "AA_2024-04-01_ATL_ORD_1", "AA_2024-05-01_ATL_ORD_1"
    other = "AA_2024-04-02_ATL_ORD_1"
    write_months(_flights(spark, (march, 1.0), (march, 1.0), (april, 1.0), (april, 2.0), (other, 3.0), (other, 3.0), ("undated", 4.0)), scratch)
    before = _files(scratch)
    # A correction with an exact copy, two different records of one flight, and a new month.
    new = _flights(spark, (april, 7.0), (april, 7.0), (april, 8.0), (may, 9.0))
    expected = [("", "undated", 4.0), ("2024-03", march, 1.0), ("2024-03", march, 1.0), ("2024-04", april, 7.0), ("2024-04", april, 8.0),
                ("2024-04", other, 3.0), ("2024-04", other, 3.0), ("2024-05", may, 9.0)]
    for _ in range(2):
        merge_flights(new, scratch)
        assert _rows(spark, scratch) == expected
    written = _files(scratch)
    assert before <= written
    assert not [f for f in written - before if "2024-03" in f]
    assert read_archive(spark, scratch).columns == [*names(FLIGHT), "month"]


def test_an_unfinished_load_is_not_read(spark, scratch):
    march = "AA_2024-03-01_ATL_ORD_1"
    write_months(_flights(spark, (march, 1.0)), scratch)
    write_months(_flights(spark, (march, 2.0)), scratch)
    last = sorted(d for d in os.listdir(scratch) if d.startswith("load="))[-1]
    os.rename(f"{scratch}/{last}/_SUCCESS", f"{scratch}/{last}/_unfinished")
    assert _rows(spark, scratch) == [("2024-03", march, 1.0)]


def test_an_empty_archive_and_an_empty_load(spark, scratch):
    assert read_archive(spark, scratch).count() == 0
    merge_flights(_flights(spark), scratch)
    assert os.listdir(scratch) == []
    merge_flights(_flights(spark, ("AA_2024-03-01_ATL_ORD_1", 1.0)), scratch)
    assert read_archive(spark, scratch).count() == 1
