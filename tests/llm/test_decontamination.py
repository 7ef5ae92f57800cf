import re

import numpy as np
import pytest

from skylane.llm import decontamination as deco
from skylane.llm.fm_index import FMIndex
from tests.llm.rows import SCHEMA, make, odd_rows, random_texts


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window):
    own, hit, names = words(text), set(), set()
    for item, phrase in items:
        theirs = words(phrase)
        for k in range(max(1, len(theirs) - window + 1) if theirs else 0):
            part = theirs[k:k + window]
            for i in range(len(own) - len(part) + 1):
                if own[i:i + len(part)] == part:
                    hit |= set(range(i, i + len(part)))
                    names |= {str(item)} if item is not None else set()
    return len(own), hit, sorted(names)


def test_index_finds_every_occurrence():
    chance = np.random.default_rng(1)
    text = np.append(chance.integers(0, 4, 600), 0)
    patterns = np.array([(a, b, c) for a in (1, 2, 3) for b in (1, 2, 3) for c in (1, 2, 3)])
    row, at = FMIndex(text, 4).search(patterns)
    expected = [(r, i) for r, p in enumerate(patterns) for i in range(len(text) - 2) if (text[i:i + 3] == p).all()]
    assert sorted(zip(row.tolist(), at.tolist())) == sorted(expected)


@pytest.mark.parametrize("slice_bytes", [16_000_000, 900])
def test_spans_match_a_plain_search(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(deco, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(deco, "STEPS", 2)
    monkeypatch.setattr(deco, "BLOCK", 5)
    texts = random_texts(2, 50, 60, "A b C é x9".split(), " ,\n")
    items = [(i, t) for i, t in enumerate(random_texts(4, 14, 9, "a B c É é x9".split()))] + [(None, "a b c b"), (77, None), (78, "é"), (10, "b b")]
    rows = make(texts) + odd_rows()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = deco.find_passages(spark.createDataFrame(rows, SCHEMA), benchmark, 4).collect()
    assert len(got) == len(rows)
    found = {(r["doc_id"], r["n_words"], frozenset(i for s in r["spans"] for i in range(s["start"], s["end"])), tuple(r["items"])) for r in got}
    expected = {r[0]: brute(r[1], items, 4) for r in rows}
    assert found == {(k, n, frozenset(hit), tuple(names)) for k, (n, hit, names) in expected.items()}


def test_windows_of_a_large_benchmark_stay_small():
    chance = np.random.default_rng(3)
    shared = "the same words open every item of this set "
    items = [(str(k), shared + " ".join(f"w{x}" for x in chance.integers(0, 20_000, 100))) for k in range(4000)]
    size = sum(len(t) for _, t in items)
    passages = deco.Passages(items, 8)
    starts, bounds, owner = passages.windows[8]
    assert passages.words.nbytes + starts.nbytes + bounds.nbytes + owner.nbytes < 6 * size
    found = list(passages.find([shared.encode(), items[7][1].encode(), b"nothing of it"]))
    assert [(n, spans, len(names)) for n, spans, names in found] == [(9, [(0, 9)], 4000), (109, [(0, 109)], 4000), (3, [], 0)]


def test_passages_are_cut_out(spark):
    docs = spark.createDataFrame(make(["Before it. One, two three! After it.", "clean", None]), SCHEMA)
    benchmark = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    kept = deco.remove_passages(docs, benchmark)
    assert kept.columns == docs.columns
    assert [r["text"] for r in sorted(kept.collect())] == ["Before it. ! After it.", "clean", None]
    assert deco.remove_passages(docs, benchmark.limit(0)).count() == 3
    assert deco.remove_passages(docs.limit(0), benchmark).count() == 0
