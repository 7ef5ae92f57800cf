import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skylane.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<double>, score string, rank string"


def plain(rows, n, percent):
    """All scores of all anchors, sorted."""
    sound = {}
    for vec_id, label, vector, *_ in sorted((r for r in rows if None not in r[:3] and None not in r[2] and np.isfinite(r[2]).all()), reverse=True):
        sound[vec_id] = label, vector
    dot = lambda a, b: int(sum(x * y for x, y in zip(a, b)))
    out = []
    for a in sound:
        if a % 3:
            continue
        scores = sorted((-dot(sound[a][1], sound[b][1]), b) for b in sound if b != a)
        for p, positive in [x for x in scores if sound[x[1]][0] == sound[a][0]][:n]:
            near = [(s, b) for s, b in scores if sound[b][0] != sound[a][0] and percent * -p <= 100 * -s <= 100 * -p]
            out += [(a, positive, k + 1, b, -p, -s) for k, (s, b) in enumerate(near[:n])]
    return sorted(out)


@pytest.mark.parametrize("sizes", [{}, {"ROWS": 40, "STEP": 7, "BLOCK": 60}])
def test_matches_all_scores(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(hard_negatives, name, value)
    chance = random.Random(11)
    centres = [[chance.randrange(-60, 60) for _ in range(5)] for _ in range(6)]
    rows = [(i, chance.randrange(3), [float(x + chance.randrange(-9, 9)) for x in chance.choice(centres)], "own", "own") for i in range(300)]
    rows += [(i, 1, [0.0] * 5, None, None) for i in range(300, 306)] + [(i, 2, [9.0] * 5, None, None) for i in range(306, 320)]
    rows += [(321, None, [1.0], None, None), (324, 1, None, None, None), (327, 1, [1.0, None], None, None), (330, 1, [float("nan")], None, None),
             (333, 1, [float("-inf")], None, None), (336, 0, [50.0, 40.0], None, None), (339, 0, [], None, None), (None, 1, [1.0], None, None), rows[3], rows[3]]
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 3 == 0, 4, 4, 70)
    assert sorted(map(tuple, got.collect())) == plain(rows, 4, 70)


def test_a_walk_ends_before_the_list_does():
    chance = np.random.default_rng(1)
    rows = np.round(chance.normal(size=(5000, 4)) * 50)
    anchors = np.round(np.array([[90.0, 5, 5, 5], [95.0, 0, 5, 9]]))
    (members, centre, widest), = [c for c in hard_negatives.clusters(np.vstack([anchors, anchors])) if len(c[0]) > 1][:1]
    norms = np.linalg.norm(rows, axis=1)
    bounds = norms * np.cos(np.maximum(np.arccos(np.clip(rows @ centre / norms, -1, 1)) - widest, 0))
    seen = []
    allowed = lambda i, j, scores: seen.append(len(j)) or np.ones_like(scores, bool)
    scores, _ = hard_negatives.walk(anchors[:1], np.arange(5000), rows, bounds, np.full(1, -np.inf), 5, allowed)
    assert sum(seen) < 2000
    assert scores[0].tolist() == sorted(rows @ anchors[0], reverse=True)[:5]


def test_no_rows_give_no_negatives(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 3 == 0).count() == 0
