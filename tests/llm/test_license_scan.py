import random
import re

from skylane.llm import license_scan
from tests.llm.rows import SCHEMA, make, odd_rows


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_places(text):
    words = plain_words(text)
    return sorted((label, i) for phrase, label in license_scan.PHRASES.items()
                  for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split())


def exact(row):
    return sorted((s["label"], s["start"]) for s in row["spans"] if s["exact"])


def test_phrases_match_a_plain_search(spark):
    chance = random.Random(12)
    parts = "the MIT License|Mit-license|CC BY|cc|by|GNU General Public License|gnu general public|Apache|license|LICENSE\n|é|Ünder".split("|")
    texts = [" ".join(chance.choice(parts) for _ in range(chance.randrange(12))) for _ in range(200)]
    rows = make(texts) + odd_rows() + [(905, "MIT License, " * 2000, None, None, None, None)]
    got = license_scan.scan(spark.createDataFrame(rows, SCHEMA)).collect()
    key = lambda x: str(x)
    assert sorted(((r["doc_id"], r["n_words"], exact(r)) for r in got), key=key) == sorted(
        ((r[0], len(plain_words(r[1])), plain_places(r[1])) for r in rows), key=key)
    assert all(s["share"] == 1 for r in got for s in r["spans"] if s["exact"])


def test_notices_are_found_with_changes_and_not_by_common_words(spark):
    notice = " ".join(license_scan.NOTICES["bsd"].split())
    changed = notice.replace("source and binary forms", "any form at all").replace("the above copyright", "the")
    half = " ".join(notice.split()[:12])
    texts = ["Some words first. " + notice + " More.", changed, half, "use of the software for any purpose with the following conditions", notice + " " + notice]
    docs = spark.createDataFrame(make(texts) + make(texts[:1]), SCHEMA)
    got = sorted(license_scan.scan(docs).collect(), key=lambda r: r["doc_id"])
    found = [[(s["label"], s["start"], s["end"]) for s in r["spans"]] for r in got]
    n = len(plain_words(notice))
    assert found[0] == found[1] == [("bsd", 3, 3 + n)]
    assert [label for label, _, _ in found[2]] == ["bsd"]
    assert found[3] == found[4] == []
    assert sorted(found[5]) == [("bsd", 0, n), ("bsd", n, 2 * n)]


def test_a_table_without_rows_gives_none(spark):
    assert license_scan.scan(spark.createDataFrame([], SCHEMA)).count() == 0
