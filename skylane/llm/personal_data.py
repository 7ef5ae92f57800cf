"""Finds email addresses, IP addresses, card numbers and phone numbers in whole texts.

Exact patterns give the spans that are certain. They also label the windows from which a
character tagger learns (see tagger.py), and the tagger adds spans that the patterns miss, such
as numbers with unusual separators or with other digits right behind them. Every span of these kinds has a digit or an at sign, so
windows without either have none and are not read.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from skylane.llm.tables import saved
from skylane.llm.tagger import STEP, WIDTH, Tagger, numbers

KINDS = ("email", "ip", "card", "phone")
#: Different windows to learn from, at most: those without a span, then those with each kind.
LEARNT = (2000, 500, 500, 500, 500)

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SIGN = re.compile(r"[0-9@]")
#: The least that a span which the tagger adds must have; it may break the patterns above.
SHAPES = {
    "email": re.compile(r"[^@\s]+\s?@\s?[^@\s]+"),
    "ip": re.compile(r"[0-9]+(?:[^0-9]{1,3}[0-9]+){3}"),
    "card": re.compile(r"(?:[0-9][^0-9]{0,2}){12,18}[0-9]"),
    "phone": re.compile(r"\W{0,2}(?:[0-9][^0-9]{0,3}){8,14}[0-9]"),
}
#: How far a window's outer parts reach in, where its neighbour's tags count.
EDGE = (WIDTH - STEP) // 2
#: Stands for the tag of characters in the middle of no window.
UNREAD = 255
SPANS = "array<struct<kind: string, start: long, end: long, exact: boolean>>"


def luhn(digits: str) -> bool:
    """The checksum of card numbers: every second digit from the right counts double."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """From each at sign outwards, so that long words without one cost nothing."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if domain and start < at:
            yield start, (last := domain.end())
        at = text.find("@", max(last, at + 1))


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """What matches the patterns, by kind and place."""
    if not SIGN.search(text):
        return []
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", a, b) for a, b in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m.groups())]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return found


def window_starts(text: str) -> list[int]:
    """Starts of all overlapping windows that hold a digit or an at sign."""
    starts, done = [], -1
    for m in SIGN.finditer(text):
        for k in range(max(done + 1, (m.start() - WIDTH) // STEP + 1, 0), m.start() // STEP + 1):
            starts.append(k * STEP)
            done = k
    return starts


def window(text: str, start: int) -> np.ndarray:
    chars = numbers(text[start:start + WIDTH])
    return np.pad(chars, (0, WIDTH - len(chars)))


def labelled(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows with their tags: 0 outside, 2k + 1 where a span of kind k begins, 2k + 2 inside.
    A span that a window cuts is tagged as far as it is seen."""
    spans = exact_spans(text)
    ahead = deque(sorted(range(len(spans)), key=lambda k: spans[k][1]))
    seen: list[int] = []
    for start in window_starts(text):
        while ahead and spans[ahead[0]][1] < start + WIDTH:
            seen.append(ahead.popleft())
        seen = sorted(k for k in seen if spans[k][2] > start)
        tags = np.zeros(WIDTH, np.int64)
        for kind, a, b in (spans[k] for k in seen):
            tags[max(a - start, 0):b - start] = 2 * KINDS.index(kind) + 2
            if a >= start:
                tags[a - start] -= 1
        yield window(text, start), tags


def learn(docs: DataFrame) -> Tagger | None:
    """A tagger trained on the windows with the smallest hashes, LEARNT of each sort, so that
    rare spans are learnt from too; nothing if no text has a span."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: list[set] = [set() for _ in LEARNT]
        bounds = [b"\xff" * 9] * len(LEARNT)
        for batch in batches:
            for c, t in (x for text in batch.column(0) if text.is_valid for x in labelled(text.as_py())):
                chars, tags = c.astype(np.uint8).tobytes(), t.astype(np.uint8).tobytes()
                order = xxhash.xxh64_digest(chars)
                for k in {(tag + 1) // 2 for tag in set(tags)} - {0} or {0}:
                    if order <= bounds[k]:
                        least[k].add((order, chars, tags))
                        if len(least[k]) >= 2 * LEARNT[k]:
                            kept = sorted(least[k])[:LEARNT[k]]
                            least[k], bounds[k] = set(kept), kept[-1][0]
        rows = [(k, *row) for k, found in enumerate(least) for row in sorted(found)[:LEARNT[k]]]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3))], ["sort", "order", "chars", "tags"])

    windows = saved(docs.select("text").mapInArrow(run, "sort int, order binary, chars binary, tags binary"), "windows")
    rows = []
    for k, n in enumerate(LEARNT):
        rows += windows.where(F.col("sort") == k).drop("sort").distinct().orderBy("order", "chars", "tags").limit(n).collect()
    rows = sorted(set(map(tuple, rows)))  # a window with two kinds counts once
    chars, tags = (np.array([np.frombuffer(r[k], np.uint8) for r in rows], np.int64) for k in (1, 2))
    if not tags.any():
        return None
    tagger = Tagger(2 * len(KINDS) + 1)
    tagger.train(chars, tags)
    return tagger


def plausible(text: str, kind: str, a: int, b: int) -> bool:
    """Whether a span has the shape and checksum of its kind and is no part of a longer word or number."""
    if text[max(0, a - 1):a].isalnum() or text[b:b + 1].isalnum() or not SHAPES[kind].fullmatch(text, a, b):
        return False
    return kind != "card" or luhn(re.sub("[^0-9]", "", text[a:b]))


def joined_tags(texts: list[str], tagger: Tagger) -> dict[int, np.ndarray]:
    """One sequence of tags for each text with windows, by its place in the list. Where
    two windows overlap, the one whose middle is nearer says the tag."""
    places = [(k, start) for k, text in enumerate(texts) for start in window_starts(text)]
    outer = {k: np.zeros(len(texts[k]), np.uint8) for k in dict(places)}
    inner = {k: np.full(len(texts[k]), UNREAD, np.uint8) for k in outer}
    for at in range(0, len(places), 1024):
        part = places[at:at + 1024]
        for (k, start), tags in zip(part, tagger.decode(np.array([window(texts[k], s) for k, s in part]))):
            for whole, a, b in (outer[k], 0, WIDTH), (inner[k], EDGE, WIDTH - EDGE):
                there = whole[start + a:start + b]
                there[:] = tags[a:a + len(there)]
    return {k: np.where(inner[k] == UNREAD, outer[k], inner[k]) for k in outer}


def added_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[str, int, int]]]:
    """The tagger's spans in each text, of any length. Tags further than EDGE from an
    at sign may come from windows that don't show it, so there an address goes on to the end of
    its word."""
    out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for k, tags in joined_tags(texts, tagger).items():
        text, last = texts[k], 0
        for a in np.flatnonzero(tags).tolist():
            if a < last:
                continue
            inside, b = (int(tags[a]) + 1) // 2 * 2, a + 1
            while b < len(text) and tags[b] == inside:
                b += 1
            kind = KINDS[inside // 2 - 1]
            if kind == "email" and (at := text.find("@", a, b)) >= 0:
                while a > last and at - a >= EDGE and text[a - 1] in LOCAL:
                    a -= 1
                while b < len(text) and b - at > EDGE and text[b] in LOCAL:
                    b += 1
                b = at + len(text[at:b].rstrip("."))  # a full stop behind it
            last = b
            if plausible(text, kind, a, b):
                out[k].append((kind, a, b))
    return out


def apart(spans: list[tuple[str, int, int]], others: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The spans that overlap none of the others."""
    starts = sorted((a, b) for _, a, b in others)
    ends = list(accumulate((b for _, b in starts), max))
    before = lambda b: bisect_left(starts, (b,))
    return [(k, a, b) for k, a, b in spans if not before(b) or ends[before(b) - 1] <= a]


def find(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans`` of every row, by kind and start: code points, end exclusive, and
    whether an exact pattern says so. Added spans never overlap exact ones. A null text has none."""
    tagger = learn(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            out = []
            for text, more in zip(texts, added_spans(texts, tagger) if tagger else [[]] * len(texts)):
                exact = exact_spans(text)
                spans = [(KINDS.index(k), a, b, e) for found, e in ((exact, True), (apart(more, exact), False)) for k, a, b in found]
                out.append([{"kind": KINDS[k], "start": a, "end": b, "exact": e} for k, a, b, e in sorted(spans)])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("exact", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, kind)], ["doc_id", "spans"])

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(run, f"doc_id long, spans {SPANS}")
