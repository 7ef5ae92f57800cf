import random
import re
import time

import numpy as np

from skylane.llm import personal_data as pii
from skylane.llm.tagger import Tagger
from tests.llm.rows import SCHEMA, make, odd_rows

# All names, numbers and addresses here are made up for the tests.


def plain(text):
    """The patterns as they are stated, searched one by one."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    out += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and pii.luhn(digits(m))]
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]


def test_exact_spans_are_those_of_the_patterns():
    chance = random.Random(1)
    for alphabet in "a@.-+ ", "0125. ", "04 -", "+12 ()x":
        for _ in range(4000):
            text = "".join(chance.choice(alphabet) for _ in range(chance.randrange(40)))
            assert pii.exact_spans(text) == plain(text)
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")


def test_hostile_texts_take_linear_time():
    for text in "a" * 300_000 + "@", "1" * 300_000, "1." * 100_000, "a@" * 100_000, "+1" * 100_000:
        pii.exact_spans(text)


def some_text(chance):
    word = lambda: "".join(chance.choice("abcdeorst") for _ in range(chance.randrange(2, 9)))
    part = chance.choice([lambda: f"{word()}@{word()}.com", lambda: ".".join(str(chance.randrange(256)) for _ in range(4)),
                          lambda: f"+1 ({chance.randrange(100, 1000)}) 555-{chance.randrange(1000, 10_000)}", lambda: str(chance.randrange(3000))])
    return " ".join(part() if k == 8 else word() for k in range(20))


def test_tagger_finds_spans_in_texts_it_has_not_seen():
    chance = random.Random(2)
    chars, tags = map(np.array, zip(*(x for _ in range(800) for x in pii.labelled(some_text(chance)))))
    tagger = Tagger(9)
    tagger.train(chars, tags, 250)
    unseen = [some_text(chance) for _ in range(300)]
    exact, found = ({(k, *s) for k, spans in enumerate(each) for s in spans} for each in (map(pii.exact_spans, unseen), pii.added_spans(unseen, tagger)))
    assert len(exact & found) >= 0.9 * len(exact) and len(found - exact) <= 0.1 * len(exact)


class AddressTagger:
    """Tags what it sees of addresses with blanks around the at sign."""

    def decode(self, chars):
        tags = np.zeros(chars.shape, np.int64)
        for k, row in enumerate(chars):
            for m in re.finditer(r"(\w* )?@( \w*(\.\w*)*)?", "".join(map(chr, row))):
                tags[k, m.start():m.end()] = 2
                tags[k, m.start()] -= m.start() > 0
        return tags


def test_length_and_place_of_added_spans_do_not_matter():
    for size in 5, 25, 40, 90, 200:
        for before in range(0, 70, 3):
            text = "- " * before + "n" * size + " @ " + "d" * size + ".com - 7 -"
            assert pii.added_spans([text], AddressTagger()) == [[("email", 2 * before, 2 * before + 2 * size + 7)]], (size, before)


def test_gradients_match_differences():
    tagger, chance = Tagger(3), np.random.default_rng(3)
    tagger.w = {k: v.astype(np.float64) for k, v in tagger.w.items()}
    chars, tags = chance.integers(0, 128, (2, 5)), chance.integers(0, 3, (2, 5))

    def loss():
        scores, _ = tagger._forward(chars)
        every = np.stack(np.meshgrid(*[range(3)] * 5, indexing="ij"), -1).reshape(-1, 5)
        value = lambda n, way: sum(scores[t, n, way[t]] for t in range(5)) + sum(tagger.w["next"][a, b] for a, b in zip(way, way[1:]))
        return sum(np.log(sum(np.exp(value(n, way)) for way in every)) - value(n, tags[n]) for n in range(2)) / 2

    found = tagger._gradients(chars, tags)
    for name, at in ("next", (0, 1)), ("out", (3, 2)), ("x", (1, 2, 5)), ("h", (0, 3, 7)), ("b", (1, 0, 9)), ("embed", (chars[0, 1], 2)):
        old = tagger.w[name][at]
        tagger.w[name][at] = old + 1e-3
        up = loss()
        tagger.w[name][at] = old - 1e-3
        assert abs((up - loss()) / 2e-3 - found[name][at]) < 1e-3, name
        tagger.w[name][at] = old


def test_rare_spans_are_learnt_from(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(pii, "LEARNT", (20, 5, 5, 5, 5))
    monkeypatch.setattr(Tagger, "train", lambda self, chars, tags: seen.append(tags))
    texts = [f"{k} " * 40 for k in range(1000, 1400)] + ["write to someone@example.com", "call +1 (555) 555-0100"]
    assert pii.learn(spark.createDataFrame(make(texts), SCHEMA))
    assert {1, 7} <= set(seen[0].ravel().tolist()) and (seen[0] == 0).all(1).sum() == 20
    assert pii.learn(spark.createDataFrame(make(texts[:9]), SCHEMA)) is None


def test_every_row_is_answered(spark):
    rows = make(["write to someone@example.com or +1 (555) 555-0100", "nothing here"]) + odd_rows()
    found = pii.find(spark.createDataFrame(rows, SCHEMA)).collect()
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["exact"]] for r in found}
    assert len(found) == len(rows) and spans[0] == [("email", 9, 28), ("phone", 32, 49)] and not any(spans[k] for k in spans if k != 0)
    assert pii.find(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_logs_take_time_in_proportion():
    line = "10.0.0.1 called 192.168.100.200 at +44 20 7946 0958\n"  # made up
    times = []
    for n in 5_000, 20_000:
        start = time.process_time()
        windows = sum(1 for _ in pii.labelled(line * n))
        spans = pii.exact_spans(line * n)
        assert pii.apart(spans, spans) == [] and windows > n
        times.append(time.process_time() - start)
    assert times[1] < 10 * times[0]


def test_spans_apart_from_others():
    spans = [("ip", a, a + n) for a in range(12) for n in (1, 3)]
    others = [("card", 2, 4), ("email", 3, 9), ("ip", 5, 6)]
    assert pii.apart(spans, others) == [s for s in spans if not any(s[1] < b and a < s[2] for _, a, b in others)]
