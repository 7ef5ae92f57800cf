"""Small documents for the tests of this folder. All texts are made up."""

import random

SCHEMA = "doc_id long, text string, source string, n_words string, row string, fingerprint string"


def make(texts, first=0):
    """Documents with extra columns whose names operators also use."""
    return [(first + i, t, "s", "own", "own", "own") for i, t in enumerate(texts)]


def odd_rows():
    return [(None, "a null id has a text of its own here", None, None, None, None), (900, None, None, None, None, None),
            (901, "", "s", None, None, None), (902, " \t\n ", "s", None, None, None),
            (903, "Twice the same row", "s", None, None, None), (903, "Twice the same row", "s", None, None, None),
            (904, "wide\x0bword " * 3000 + "é漢 \U0001f600", "s", None, None, None)]


def random_texts(seed, n, words=12, vocabulary="a b c d e f g é".split(), breaks=" \n"):
    chance = random.Random(seed)
    return ["".join(chance.choice(vocabulary) + chance.choice(breaks) for _ in range(chance.randrange(words))) for _ in range(n)]
