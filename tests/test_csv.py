"""CSV export lines: typed parsing, validation reasons, line numbering."""

import os

from skylane.operators.validation import line_reasons
from skylane.sources.csv import parse_raw_lines, read_raw_csv, read_text_lines

HEADER = ("DAY_OF_MONTH,DAY_OF_WEEK,FL_DATE,CARRIER,FL_NUM,ORIGIN,DEST,CRS_DEP_TIME,"
          "DEP_DELAY_NEW,CRS_ARR_TIME,ARR_DELAY_NEW,CRS_ELAPSED_TIME,DISTANCE")

# Made-up export lines covering each written form and each kind of damage.
LINES = [
    ("a.csv", 1, HEADER),
    ("a.csv", 2, "1,7,2017-01-01,AA,1678,ATL,LGA,1700,0.00,1912,0.00,132.00,762.00"),
    ("a.csv", 3, "1,6,2017-04-01,WN,27,ATL,BOS,1730,61.00,2000,60.00,150.00,946.00\r"),
    ("a.csv", 4, ""),
    ("a.csv", 5, HEADER),
    ("a.csv", 6, "6,1,5/6/2024,WN,6710,ATL,LGA,0630,5.00,1005,0.00,215.00,1365.00"),
    ("a.csv", 7, "20,1,2024-05-20,AA,361,ELP,CLT,1420,0.00,NA,8.00,133.00,744.00"),
    ("a.csv", 8, "1,2,3"),
    ("a.csv", 9, "1,2,2024-05-01,AA,1,ATL,LGA,0705,1,1005,0,1,1,extra,more"),
    ("a.csv", 10, "junk ÄÖ line without commas"),
    ("b.csv", 1, HEADER + ","),
    ("b.csv", 2, '20,1,2024-05-20,"DL","5973","ORD","OGM",1050,27.00,1757,41.00,367.00,2585.00,'),
    ("b.csv", 3, HEADER + ","),
    ("b.csv", 4, "20,1,2024-05-20,DL,1,ORD,OGM,1050,,1757,,367.00,2585.00,"),
    ("b.csv", 5, "20,1,2024-05-20,DL,1,ORD,OGM,1050,1d,1757,0,367.00,2585.00,"),
    ("b.csv", 6, '"20",1,"2024-05-20",DL,1,ORD,OGM,1050,"12.00","1757",0,367.00,2585.00,'),
    ("b.csv", 7, '20,1,2024-05-20,DL,1,ORD,OGM,1050,"1d",1757,0,367.00,2585.00,'),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_parse_binds_by_position_and_nulls_bad_cells(spark):
    rows = {(r.file_name, r.line_no): r for r in parse_raw_lines(lines_df(spark)).collect()}
    assert ("a.csv", 1) not in rows and ("a.csv", 4) not in rows  # header and blank line
    r = rows[("a.csv", 3)]
    assert (r.carrier, r.crs_dep_time, r.distance) == ("WN", 1730, 946.0)  # CR removed
    assert rows[("a.csv", 5)].carrier == "CARRIER"  # a repeated header is a row
    assert rows[("a.csv", 6)].fl_date is None  # only yyyy-MM-dd dates
    assert rows[("a.csv", 7)].crs_arr_time is None  # NA
    short = rows[("a.csv", 8)]
    assert (short.day_of_month, short.day_of_week, short.fl_date, short.distance) == (1, 2, None, None)
    extra = rows[("a.csv", 9)]
    assert (extra.crs_dep_time, extra.distance) == (705, 1.0)  # leading zero, extra fields ignored
    quoted = rows[("b.csv", 2)]
    assert (quoted.carrier, quoted.fl_num, quoted.dest, quoted.distance) == ("DL", "5973", "OGM", 2585.0)
    assert rows[("b.csv", 4)].dep_delay_new is None  # empty cell
    assert rows[("b.csv", 5)].dep_delay_new is None  # not a plain decimal
    assert len(rows) == 14


def test_validation_reasons(spark):
    got = {(r.file_name, r.line_no): r.reason for r in line_reasons(lines_df(spark)).collect()}
    assert got == {
        ("a.csv", 4): "blank",
        ("a.csv", 5): "header",
        ("a.csv", 6): "bad_value",
        ("a.csv", 7): "bad_value",
        ("a.csv", 8): "field_count",
        ("a.csv", 9): "field_count",
        ("a.csv", 10): "field_count",
        ("b.csv", 3): "header",
        ("b.csv", 5): "bad_value",
        ("b.csv", 7): "bad_value",
    }


def test_validation_keeps_line_text(spark):
    rows = line_reasons(lines_df(spark)).where("line_no = 10").collect()
    assert rows[0].line == "junk ÄÖ line without commas"


def test_read_text_lines_numbers_lines_across_blocks(spark, scratch):
    files = {}
    for k, n in [("one.csv", 5), ("two.csv", 3000)]:
        text = [f"{k}-line-{i:05d}" + "x" * 50 for i in range(1, n + 1)]
        with open(os.path.join(scratch, k), "w") as fh:
            fh.write("\n".join(text) + "\n")
        files[k] = text
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")  # force several blocks per file
    try:
        got = read_text_lines(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == 3005
    for r in got:
        name = os.path.basename(r.file_name)
        assert files[name][r.line_no - 1] == r.line


def test_lines_from_files_parse_like_spark_csv_reader(spark, scratch):
    path = os.path.join(scratch, "export.csv")
    body = [HEADER, LINES[1][2], LINES[2][2].rstrip("\r"), LINES[6][2]]
    with open(path, "w") as fh:
        fh.write("\n".join(body) + "\n")
    ours = parse_raw_lines(read_text_lines(spark, path)).drop("file_name", "line_no")
    theirs = read_raw_csv(spark, path)
    assert sorted(map(tuple, ours.collect()), key=str) == sorted(map(tuple, theirs.collect()), key=str)


def test_spark_csv_reader_keeps_trailing_comma_rows(spark, scratch):
    path = os.path.join(scratch, "trailing.csv")
    with open(path, "w") as fh:
        fh.write(HEADER + ",\n")
        fh.write("1,7,2017-01-01,AA,1678,ATL,LGA,1700,0.00,1912,0.00,132.00,762.00,\n")
        fh.write("1,7,2017-01-01,AA,1679,ATL,LGA,1700,,1912,NA,132.00,762.00,\n")
    rows = read_raw_csv(spark, path).orderBy("fl_num").collect()
    assert len(rows) == 2
    assert (rows[0].crs_dep_time, rows[0].distance) == (1700, 762.0)
    assert rows[1].dep_delay_new is None and rows[1].arr_delay_new is None


def test_read_text_lines_numbers_compressed_files(spark, scratch):
    import gzip

    text = [f"row-{i}" for i in range(1, 501)]
    path = os.path.join(scratch, "export.csv.gz")
    with gzip.open(path, "wt") as fh:
        fh.write("\n".join(text) + "\n")
    got = sorted((r.line_no, r.line) for r in read_text_lines(spark, path).collect())
    assert got == list(enumerate(text, start=1))
