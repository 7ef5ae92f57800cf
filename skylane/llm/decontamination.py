"""Finds passages of benchmark items in documents, and cuts them out.

A passage is any window of ``window`` consecutive words of an item. Every batch of documents
is a shard with an FM-index of its own, in which all windows are searched at once. Only words
that some item has can be part of a passage, so the index covers just the stretches made of
such words that are long enough for the shortest window; nothing else can match.

A benchmark of more than SLICE_BYTES goes over the documents in slices, one after the other in
the same tasks. After every STEPS slices the documents are written down, so a task has that many
slices in memory at most, however large the benchmark is. No text is shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from skylane.llm.fm_index import FMIndex
from skylane.llm.tables import saved

#: Benchmark text that is sent to the workers at once.
SLICE_BYTES = 16_000_000
#: Slices that are searched between two written tables.
STEPS = 4
#: Windows that are searched for together.
BLOCK = 1 << 17
#: Words are what is left of ASCII letters (in lower case), digits and all beyond ASCII.
WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def equal_windows(words: np.ndarray, n: int) -> np.ndarray:
    """A number for the n words from each position, the same where these words are the same."""
    kind, width = words.astype(np.int64), 1
    while width < n:
        step = min(width, n - width)
        kind = np.unique(kind[:-step] * (int(kind.max()) + 1) + kind[step:], return_inverse=True)[1]
        width += step
    return kind


class Passages:
    """The windows of some benchmark items, as places in one sequence of word numbers."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.names = [item for item, _ in items]
        parts = []
        for _, text in items:
            words = (text or "").encode().translate(WORDS).split()
            parts.append(np.fromiter((self.numbers.setdefault(w, len(self.numbers) + 1) for w in words), np.int32, len(words)))
        self.words = np.concatenate([*parts, np.zeros(0, np.int32)])
        sizes = np.array([len(p) for p in parts], np.int64)
        ends = np.cumsum(sizes)
        #: By length: a place of each different window, and the items that have it from ``bounds`` on.
        self.windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for n in np.unique(np.minimum(sizes[sizes > 0], window)).tolist():
            chosen = np.flatnonzero(sizes >= n if n == window else sizes == n)
            count = sizes[chosen] - n + 1
            owner = np.repeat(chosen, count).astype(np.int32)
            start = np.arange(len(owner)) + np.repeat((ends - sizes)[chosen] - np.cumsum(count) + count, count)
            kind = equal_windows(self.words, n)[start]
            order = np.argsort(kind, kind="stable")
            bounds = np.flatnonzero(np.diff(kind[order], prepend=-1, append=-1))
            self.windows[n] = start[order[bounds[:-1]]], bounds, owner[order]

    def owners(self, n: int, which: int) -> set:
        """The item_ids with a window."""
        _, bounds, owner = self.windows[n]
        return {self.names[k] for k in owner[bounds[which]:bounds[which + 1]].tolist()} - {None}

    def find(self, texts: list[bytes | None]) -> Iterator[tuple[int, list[tuple[int, int]], set]]:
        """Of each text: its words, the spans of words in passages (end exclusive), the items."""
        shortest = min(self.windows, default=math.inf)
        sizes, parts, places = [], [], []
        for k, text in enumerate(texts):
            words = (text or b"").translate(WORDS).split()
            sizes.append(len(words))
            if len(words) < shortest:
                continue
            ids = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
            edges = np.flatnonzero(np.diff(ids != 0, prepend=False, append=False))
            for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
                if b - a >= shortest:
                    parts += [ids[a:b], np.zeros(1, np.int64)]
                    places.append((k, a, b - a + 1))
        spans, items = defaultdict(list), defaultdict(set)
        if parts:
            text = np.concatenate(parts)
            of, start, length = (np.array(x) for x in zip(*places))
            base = np.concatenate(([0], np.cumsum(length)[:-1]))
            index, change = FMIndex(text, len(self.numbers) + 1), np.zeros(len(text) + 1, np.int64)
            for n, (starts, _, _) in self.windows.items():
                all_windows = np.lib.stride_tricks.sliding_window_view(self.words, n)
                for first in range(0, len(starts), BLOCK):
                    which, at = index.search(all_windows[starts[first:first + BLOCK]])
                    np.add.at(change, at, 1)
                    np.add.at(change, at + n, -1)
                    owner = of[np.searchsorted(base, at, "right") - 1]
                    for k, w in np.unique(np.stack((owner, which + first)), axis=1).T.tolist():
                        items[k] |= self.owners(n, w)
            edges = np.flatnonzero(np.diff(np.cumsum(change[:-1]) > 0, prepend=False, append=False))
            for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
                run = np.searchsorted(base, a, "right") - 1
                shift = int(start[run] - base[run])
                spans[int(of[run])].append((a + shift, b + shift))
        for k, size in enumerate(sizes):
            yield size, spans[k], items[k]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that overlap or touch as one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def cut(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without these spans of words; what stands between words stays outside them."""
    is_word = np.frombuffer(text.translate(WORDS), np.uint8) != 32
    edges = np.flatnonzero(np.diff(is_word, prepend=False, append=False))
    kept, last = [], 0
    for a, b in spans:
        kept.append(text[last:edges[2 * a]])
        last = edges[2 * b - 1]
    return b"".join([*kept, text[last:]])


def _marked(docs: DataFrame, benchmark: DataFrame, window: int, cutting: bool) -> DataFrame:
    """``row`` (the input row, without its text if not cutting), ``text``, ``n_words``, ``spans``, ``items``."""
    if window < 1:
        raise ValueError("window must be 1 or more")
    items = benchmark.select(benchmark["item_id"].cast("string").alias("item"), benchmark["text"].alias("text"))
    total = items.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    n = math.ceil(total / SLICE_BYTES) or 1
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("row"),
                       docs["text"].cast("binary").alias("text"), F.lit(0).cast("long").alias("n_words"),
                       F.expr("CAST(array() AS array<struct<start: long, end: long>>)").alias("spans"),
                       F.expr("CAST(array() AS array<string>)").alias("items"))
    for k in range(n):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k).collect()
        sent = docs.sparkSession.sparkContext.broadcast([tuple(x) for x in part])
        rows = rows.mapInArrow(_marker(sent, window, k == n - 1, cutting), rows.schema)
        if k % STEPS == STEPS - 1 and k < n - 1:
            rows = saved(rows, "searched")
    return rows


def _marker(sent, window: int, last: bool, cutting: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(sent.value, window)
        for batch in batches:
            row, texts, _, old_spans, old_items = batch.columns
            texts = texts.to_pylist()
            sizes, spans, items = [], [], []
            for (size, found, names), a, b in zip(passages.find(texts), old_spans.to_pylist(), old_items.to_pylist()):
                sizes.append(size)
                spans.append(merged(found + [(x["start"], x["end"]) for x in a]) if a else found)
                items.append(sorted(names | set(b)))
            if last:
                texts = [cut(t, s) if s else t for t, s in zip(texts, spans)] if cutting else [None] * len(texts)
            spans = [[{"start": a, "end": b} for a, b in s] for s in spans]
            yield pa.RecordBatch.from_arrays(
                [row, pa.array(texts, pa.binary()), pa.array(sizes, pa.int64()), pa.array(spans, SPANS),
                 pa.array(items, pa.list_(pa.string()))], batch.schema.names)

    return run


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """doc_id, ``n_words``, ``spans`` (of words in passages, end exclusive) and ``items`` (the
    item_ids with passages there, as sorted text) for every row.

    An item of fewer words than the window is one passage; one without words is none. A null
    text has no words. Passages of an item without item_id count as spans, not as items."""
    return _marked(docs.select("doc_id", "text"), benchmark, window, False).select(
        "row.doc_id", "n_words", "spans", "items")


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents with benchmark passages cut out of their text, with their own columns.
    Documents without any stay as they are."""
    found = _marked(docs, benchmark, window, True)
    return found.select(*(F.col("text").cast("string").alias(c) if c == "text" else F.col("row")[c].alias(c)
                          for c in docs.columns))
