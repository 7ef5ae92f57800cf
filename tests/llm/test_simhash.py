import random
import re

import numpy as np
import xxhash

from skylane.llm import simhash
from skylane.llm.components import components
from tests.llm.rows import SCHEMA, make, odd_rows


def plain_fingerprint(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42) for i in range(max(1, len(words) - n + 1))] if words else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(numbers, near):
    """The smallest index that each can reach."""
    root = list(range(len(numbers)))
    for _ in numbers:
        for i, a in enumerate(numbers):
            for j, b in enumerate(numbers):
                if near(a, b):
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_groups_match_all_pairs(spark):
    chance = random.Random(5)
    base = [" ".join(chance.choice("Lorem ipsum dolor sit amet no quo te".split()) + str(chance.randrange(40)) for _ in range(70)) for _ in range(8)]
    texts = []
    for _ in range(60):
        words = chance.choice(base).split()
        for _ in range(chance.randrange(3)):
            words[chance.randrange(len(words))] = "new"
        texts.append(" ".join(words))
    rows = make(texts + ["", "A b", "a B", None]) 
    got = sorted(simhash.near_copies(spark.createDataFrame(rows, SCHEMA)).collect())
    prints = [plain_fingerprint(r[1], 4) for r in rows]
    assert [r["fingerprint"] % (1 << 64) for r in got] == prints
    assert [r["component_id"] for r in got] == groups(prints, lambda a, b: (a ^ b).bit_count() <= 4)


def test_links_connect_close_fingerprints(spark, monkeypatch):
    chance = random.Random(6)
    numbers = [chance.getrandbits(64) for _ in range(20)]
    for _ in range(150):
        numbers.append(chance.choice(numbers) ^ sum({1 << chance.randrange(64) for _ in range(chance.randrange(1, 7))}))
    numbers = sorted({n - (1 << 64) if n >> 63 else n for n in numbers})
    expected = groups(numbers, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 4)
    for crowd in 20_000, 5:  # with 5, common keys are dealt again
        monkeypatch.setattr(simhash, "CROWD", crowd)
        found = simhash.links(spark.createDataFrame([(n,) for n in numbers], "fingerprint long"))
        assert all(((a ^ b) % (1 << 64)).bit_count() <= 4 for a, b in found.collect())
        root = {r["node"]: r["root"] for r in components(found).collect()}
        assert [root.get(n, n) for n in numbers] == [numbers[i] for i in expected]


def test_a_dense_group_gives_a_link_less_than_members():
    group = np.array([0, *(1 << b for b in range(40))])
    assert sum(len(a) for a, _ in simhash.grow_links(group, 4)) == len(group) - 1


def test_components_of_a_long_path(spark):
    links = spark.range(0, 200).selectExpr("id + 1 AS a", "id AS b")
    assert {r["root"] for r in components(links).collect()} == {0}
    assert components(links.limit(0)).count() == 0


def test_one_of_each_group_stays(spark):
    rows = make(["one text of some words", "One text of some words", "another text that differs"]) + odd_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, (r["doc_id"] for r in kept.collect()))) == ["0", "2", "900", "903", "904", "None"]
    assert simhash.keep_one(docs.limit(0)).count() == 0


def test_repeated_and_missing_doc_ids_lose_no_group(spark):
    texts = [(1, "one text of some words"), (1, "another text that differs"), (2, "Another text that differs"),
             (None, "a third text without id"), (None, "a third text without id"), (None, "one text of some words")]
    kept = simhash.keep_one(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, (texts[0], texts[1], texts[3])))
