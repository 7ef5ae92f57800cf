import random
from collections import Counter

import numpy as np

from skylane.llm import repeated_text as rep
from skylane.llm.suffix_array import suffix_array
from tests.llm.rows import SCHEMA, make, odd_rows


def brute(texts, n):
    """What is left of each text, the spans removed, by counting every string."""
    many = Counter(t[i:i + n] for t in texts for i in range(len(t) - n + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - n + 1):
            if many[t[i:i + n]] > 1:
                gone[i:i + n] = b"\1" * n
        yield len(t), sum(a and not b for a, b in zip(gone, b"\0" + gone)), bytes(c for c, g in zip(t, gone) if not g)


def test_suffixes_are_sorted():
    chance = np.random.default_rng(1)
    for _ in range(500):
        text = chance.integers(1, int(chance.integers(2, 6)), int(chance.integers(0, 40)))
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def some_texts(chance):
    word = lambda: "".join(chance.choice("abcdeé") for _ in range(6))
    shared = [" ".join(word() for _ in range(60)) for _ in range(4)]
    texts = []
    for _ in range(50):
        text = " ".join(word() for _ in range(chance.randrange(30)))
        for _ in range(chance.randrange(4)):
            s = chance.choice(shared)
            a = chance.randrange(len(s))
            text += s[a:a + chance.randrange(400)] + word()
        texts.append(text)
    return texts + ["a" * 500, "ab" * 120, texts[0], texts[1][5:], "x" * 199, "y" * 200, "y" * 200]


def test_what_is_left_matches_a_count_of_all_strings(spark, monkeypatch):
    texts = some_texts(random.Random(2))
    rows = make(texts) + odd_rows()
    expected = sorted(zip((str(r[0]) for r in rows), brute([(r[1] or "").encode() for r in rows], 200)))
    for chunk, crowd in (1 << 22, 1 << 22), (150, 1 << 22), (1 << 22, 0), (1 << 22, 2000):
        monkeypatch.setattr(rep, "CHUNK", chunk)
        monkeypatch.setattr(rep, "CROWD", crowd)
        got = rep.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
        assert sorted((str(r["doc_id"]), (r["n_bytes"], r["n_spans"], bytes(r["kept"]))) for r in got) == expected


def test_an_empty_table(spark):
    assert rep.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
