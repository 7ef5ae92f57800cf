"""Decoding and encoding of JSON messages."""

import json
import re

from skylane.functions.messages import decode_messages, decoded_records, encode_json
from skylane.schemas import FLIGHT
from skylane.sources.jsonlines import read_json_lines
from skylane.streaming.screen import screen

# Made-up message texts, junk included.
MSGS = [
    ('{"_id":"a","dofW":3,"carrier":"AA","crsdeptime":1700}', True),
    ('   {"_id":"b","crsdeptime":1700.0}  ', True),
    ("{}", True),
    ('[{"_id":"c"},{"_id":"d"}]', False),
    ("", False),
    (None, False),
    ('{"_id":"e","dofW":', False),
    ("not json: naïve", False),
    ('{"_id":"f"} trailing', False),
    ('{"_id":"g"}{"_id":"h"}', False),
    ('"text"', False),
    ("null", False),
    ('{"_id":"a"}] junk', False),
    ('{"_id":"a"}],[1', False),
    ('{"_id":"a"},{"_end":true}', False),
    ("{'_id':'q'}", False),
    ('{"_id":"a"},{"_end":true}]', False),
    ('{"_id":"a"},{"_end":"~~~~~~~~~~~~~~~~~~~"}]', False),
    ('{"_id":"a"},{"\\u005fend":[1E9,1E9,1E9,1E9,1E9,1E9,1E9]}]', False),
    ('{"_id":"own","_end":"a field of the message"}', True),
    ('{"_id":"i","dofW":"seven","dist":5}', True),
]


def test_decode_flags_exactly_one_object(spark):
    df = spark.createDataFrame([(i, m) for i, (m, _) in enumerate(MSGS)], "k int, msg string")
    rows = sorted(decode_messages(df, FLIGHT, keep=["k"]).collect())
    assert [rows[i].decoded for i in range(len(MSGS))] == [ok for _, ok in MSGS]
    assert rows[0].crsdeptime == 1700.0 and rows[0].dofW == 3
    assert rows[1]._id == "b"
    assert rows[3]._id is None
    assert (rows[-1].dofW, rows[-1].dist) == (None, 5.0)  # a value of the wrong type is null
    assert decoded_records(df, FLIGHT, keep=["k"]).count() == sum(ok for _, ok in MSGS)


def test_encode_then_decode_gives_the_rows_back(spark):
    rows = [("a", 1, "AA", "ATL", "ORD", 17, 1700.0, None, 1912.0, 3.0, 132.0, 762.0),
            ("a", 1, "AA", "ATL", "ORD", 17, 1700.0, None, 1912.0, 3.0, 132.0, 762.0),
            (None, None, None, None, None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, FLIGHT)
    encoded = encode_json(df)
    texts = [r.msg for r in encoded.collect()]
    assert all("null" not in t for t in texts)
    back = decode_messages(encoded, FLIGHT, flag=None)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_json_lines_take_one_object_or_an_array_of_them(spark, scratch):
    lines = ['{"_id":"a"}', '{"_id":"b"} junk', "{'_id':'c'}", '[{"_id":"d"},{"_id":"e"}]', "", "  ", "null", "[]x", ' {"_id":"f"} ', '[{"_id":"g"}],"x":1', '[{"_id":"h"}],[{"_end":true}]]', "[]"]
    spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.text(f"{scratch}/lines")
    found = read_json_lines(spark, f"{scratch}/lines").collect()
    assert [r["_id"] for r in found] == ["a", None, None, "d", "e", None, None, "f", None, None]


def test_a_feature_that_is_not_a_number_is_screened(spark):
    whole = {"_id": "a", "dofW": 1, "carrier": "AA", "origin": "ATL", "dest": "ORD", "crsdephour": 9, "crsdeptime": 900.0,
             "crsarrtime": 1000.0, "crselapsedtime": 60.0, "dist": 500.0}
    texts = [json.dumps(whole), json.dumps(whole | {"dist": "NaN"}), "null", json.dumps(whole) + "]"]
    found = screen(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "k int, msg string"), {"carrier": ["AA"]})
    assert [r["reason"] for r in sorted(found.select("k", "reason").collect())] == [None, "missing_feature", "undecodable", "undecodable"]


def test_generated_methods_are_short_enough_to_be_compiled(spark, capsys):
    df = spark.createDataFrame([(i, m) for i, (m, _) in enumerate(MSGS)], "k int, msg string")
    places = {c: ["AA", "ATL"] for c in ("carrier", "origin", "dest", "dofW")}
    for found in screen(df, places), screen(df, places).where("reason IS NOT NULL"), decode_messages(df, FLIGHT, keep=["k"]):
        found.explain("codegen")
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) < 8000  # bytes; the JVM only interprets longer ones
