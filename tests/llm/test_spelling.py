import random
import re
from collections import Counter

import pytest

from skylane.llm import spelling
from tests.llm.rows import SCHEMA, make, odd_rows


def edits(word, letters):
    """All words that one letter put in, left out or replaced makes of a word."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters} - {word}


def plain_groups(counts, letters, ratio=5):
    near = {w: sorted((-counts[x], x) for x in edits(w, letters) - {w} if x in counts) for w in counts}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= ratio * counts[w] else None for w in counts}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), counts[w], len(near[w]), form[w] and counts[form[w]]) for w in counts)


@pytest.mark.parametrize("crowd", [20_000, 7])
def test_variants_match_a_search_of_all_edits(spark, monkeypatch, crowd):
    monkeypatch.setattr(spelling, "CROWD", crowd)  # with 7, branches are dealt in parts
    chance, letters = random.Random(13), "abmnzéÉ"
    words = {"".join(chance.choice(letters) for _ in range(chance.randrange(1, 6))) for _ in range(900)} | {"a" * 300, "a" * 301}
    counts = {w: int(5 ** chance.uniform(0, 6)) for w in words}
    got = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect())) == plain_groups(counts, letters)


def test_replaced_letters_are_found_whichever_word_comes_first(spark):
    letters = "abcdefghijklmnopqrstuvwxyzàéîõüÿ"
    counts = {f"w{a}rd{b}": 1 + i for i, (a, b) in enumerate((a, b) for a in letters for b in "ae")}
    got = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert sorted(map(tuple, got.collect())) == plain_groups(counts, letters)


def test_words_are_counted_in_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED", 3)
    texts = ["Letters LETTERS letters-Letters lettersÉ", "Ünder ünder short × 12letters", None] * 3
    rows = make(texts) + odd_rows()
    got = dict(map(tuple, spelling.count_words(spark.createDataFrame(rows, SCHEMA), 5, 2).collect()))
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    plain = Counter(w for r in rows for w in re.findall("[A-Za-zÀ-ÿ]+", lower(r[1])) if len(w) >= 5)
    assert got == {w: n for w, n in plain.items() if n >= 2}


def test_no_words_give_no_groups(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert spelling.group_variants(spelling.count_words(docs)).count() == 0
