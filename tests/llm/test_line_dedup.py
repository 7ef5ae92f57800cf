import random

from skylane.llm.line_dedup import delete_repeated_runs
from tests.llm.rows import SCHEMA, make, odd_rows


def brute(rows, n, words=50):
    """Every run of n lines, or of fewer with enough words, that begins at an earlier place too goes."""
    places, runs, out = {}, [], []
    for d, text in enumerate(rows):
        lines = [(i, x.strip(" \t")) for i, x in enumerate(text.split("\n")) if x.strip(" \t")]
        for i, size in ((i, k) for k in range(1, n + 1) for i in range(len(lines) - k + 1)):
            key = tuple(x for _, x in lines[i:i + size])
            if size == n or len(" ".join(key).split()) >= words:
                runs.append((d, key, {k for k, _ in lines[i:i + size]}, (d, lines[i][0])))
                places.setdefault(key, (d, lines[i][0]))
    for d, text in enumerate(rows):
        gone = set().union(*(at for e, key, at, place in runs if e == d and places[key] != place))
        out.append(("\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone), len(gone)))
    return out


def test_matches_a_plain_search_of_all_runs(spark):
    chance = random.Random(3)
    for n in 2, 3, 4:
        texts = ["\n".join(chance.choice(["a", "b", "c ", " c", "d", ""]) for _ in range(chance.randrange(9))) for _ in range(60)]
        docs = spark.createDataFrame(make(texts), SCHEMA)
        got = sorted(delete_repeated_runs(docs, n).select("doc_id", "text", "n_deleted_lines").collect())
        assert [tuple(r)[1:] for r in got] == brute(texts, n)


def test_short_runs_of_many_words_match_a_plain_search(spark):
    chance = random.Random(4)
    lines = ["a", "b", "two  words", "now\tthree words ", "here are four words", ""]
    texts = ["\n".join(chance.choice(lines) for _ in range(chance.randrange(6))) for _ in range(60)]
    docs = spark.createDataFrame(make(texts), SCHEMA)
    for n in 2, 4:
        got = sorted(delete_repeated_runs(docs, n, 4).select("doc_id", "text", "n_deleted_lines").collect())
        assert [tuple(r)[1:] for r in got] == brute(texts, n, 4)


def test_a_long_paragraph_between_other_neighbours_goes(spark):
    long, short = (" ".join(f"word{k}" for k in range(n)) for n in (50, 49))
    texts = [f"one\n{long}\ntwo\n{short}", f"three\n{long}\nfour", long, f"five\n{short}"]
    got = sorted(delete_repeated_runs(spark.createDataFrame(make(texts), SCHEMA)).select("doc_id", "text").collect())
    assert [r["text"] for r in got] == [texts[0], "three\nfour", "", texts[3]]


def test_a_run_that_only_a_later_place_shares_whole_goes(spark):
    texts = ["a\nb\nx", "y\na\nb\nc", "a\nb\nc"]
    got = sorted(delete_repeated_runs(spark.createDataFrame(make(texts), SCHEMA)).select("doc_id", "text").collect())
    assert [r["text"] for r in got] == [*texts[:2], ""]


def test_odd_rows_stay(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    got = delete_repeated_runs(docs)
    assert sorted(map(str, (tuple(r)[:-1] for r in got.collect()))) == sorted(map(str, odd_rows()))
    assert delete_repeated_runs(docs.limit(0)).count() == 0
