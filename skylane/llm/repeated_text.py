"""Removes every byte that lies in a long string which also starts somewhere else.

All strings of ``length`` bytes are compared by suffix arrays, spread over the cluster like this:

1. Each string is dealt to its anchor, the group of GRAM bytes in it with the smallest hash. Equal
   strings have equal anchors, so they meet; strings that follow each other mostly share an anchor
   and travel as one fragment. Fragments whose anchor is found once end here.
2. Equal fragments are counted as one. If an anchor has several different fragments, their suffixes
   are sorted by the difference cover method, and neighbours with ``length`` equal bytes are repeats.
   Fragments of an anchor that are too many for one task are compared string by string instead.
3. The repeated parts go back to their documents, where their union is cut out.

Texts move once, into buckets by document: both steps that need their bytes read them there. Apart
from that, only hashes and places move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from skylane.llm.suffix_array import suffix_array
from skylane.llm.tables import saved, saved_in_buckets

GRAM = 64
#: Strings of one text that are looked at together; their places fit the low bits of a key.
CHUNK, PLACE = 1 << 22, 24
#: Bytes of fragments that are sorted together.
SORTED = 1 << 18
#: Bytes of different fragments that an anchor may have to be sorted in one task.
CROWD = 1 << 22
MIX = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position, built by doubling their number."""
    h, width = (text.astype(np.uint64) + np.uint64(1)) * MIX, 1
    while width < GRAM:
        h = (h[:-width] ^ (h[:-width] >> np.uint64(29))) * MIX + h[width:]
        width *= 2
    return h ^ (h >> np.uint64(32))


def fragments(text: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """(start, strings, anchor, hash) of the fragments of a text: each string of ``length`` bytes
    starts in exactly one, and ``strings`` of them start in it one after the other."""
    grams = length - GRAM + 1
    for base in range(0, len(text) - length + 1, CHUNK):
        part = text[base:base + CHUNK + length - 1]
        hashes = gram_hashes(np.frombuffer(part, np.uint8))
        place = np.arange(len(hashes), dtype=np.uint64)
        least, width = hashes >> np.uint64(PLACE) << np.uint64(PLACE) | (np.uint64((1 << PLACE) - 1) - place), 1
        while 2 * width <= grams:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < grams:
            least = np.minimum(least[:width - grams], least[grams - width:])
        starts = np.flatnonzero(np.diff(least, prepend=~least[:1]))
        sizes = np.diff(starts, append=len(least))
        anchors = hashes[(1 << PLACE) - 1 - (least[starts] & np.uint64((1 << PLACE) - 1)).astype(np.int64)].view(np.int64)
        for start, size, anchor in zip(starts.tolist(), sizes.tolist(), anchors.tolist()):
            digest = xxhash.xxh3_64_intdigest(part[start:start + size + length - 1])
            yield base + start, size, anchor, digest - (1 << 64) * (digest >> 63)


def repeats(parts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """Of each fragment, the spans (end exclusive) covered by strings that also start elsewhere
    in these fragments."""
    ends = np.cumsum([len(p) + 1 for p in parts])
    text = np.frombuffer(b"".join(p + b"\0" for p in parts), np.uint8).astype(np.int64) + 1
    text[ends - 1] = 1  # any number does: strings do not reach into it
    owner = np.repeat(np.arange(len(parts)), [len(p) + 1 for p in parts])
    order = suffix_array(text)
    order = order[order + length < ends[owner[order]]]
    raw = np.frombuffer(text.astype(np.uint16).tobytes() + bytes(8), np.uint8)
    words = np.lib.stride_tricks.as_strided(raw[:8].view(np.uint64), (len(text),), (2,))  # four numbers from each place
    equal = np.arange(max(len(order) - 1, 0))
    for k in [*range(0, length - 3, 4), length - 4]:
        equal = equal[words[order[equal] + k] == words[order[equal + 1] + k]]
    change = np.zeros(len(text) + 1, np.int64)
    starts = np.unique(np.concatenate((order[equal], order[equal + 1]))) if len(equal) else equal
    change[starts] += 1
    np.subtract.at(change, starts + length, 1)
    edges = np.flatnonzero(np.diff(np.cumsum(change[:-1]) > 0, prepend=False, append=False))
    out: list[list[tuple[int, int]]] = [[] for _ in parts]
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        first = int(ends[owner[a]]) - len(parts[owner[a]]) - 1
        out[owner[a]].append((a - first, b - first))
    return out


def cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without these spans, and how many they are once those that touch are one."""
    kept, end, n = [], 0, 0
    for a, b in sorted(spans):
        if a > end or not n:
            kept.append(text[end:a])
            n += 1
        end = max(end, b)
    return b"".join([*kept, text[end:]]), n


def _mapped(df: DataFrame, schema: str, rows) -> DataFrame:
    """A row of the schema for each tuple that ``rows`` makes of a batch."""
    kinds = {"long": pa.int64(), "binary": pa.binary(), "spans": pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))}
    fields = [x.split() for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in rows(batches):
            held.append(row)
            size += 50 + (len(row[-1]) if isinstance(row[-1], bytes) else 0)
            if size > 8_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*held), fields)], [n for n, _ in fields])
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*held), fields)], [n for n, _ in fields])

    return df.mapInArrow(run, schema.replace(" spans", " array<struct<a: long, b: long>>"))


def repeated_strings(cuts: DataFrame, length: int) -> DataFrame:
    """anchor, fragment and ``found``, the spans covered by strings that also start elsewhere in
    the fragments of the anchor. Strings are counted by their hashes, so no task needs them all."""
    def hashes(batches):
        for batch in batches:
            for anchor, fragment, text in zip(*(c.to_pylist() for c in batch.columns)):
                for k in range(len(text) - length + 1):
                    digest = xxhash.xxh3_64_intdigest(text[k:k + length])
                    yield anchor, fragment, k, digest - (1 << 64) * (digest >> 63)

    strings = saved(_mapped(cuts, "anchor long, fragment long, start long, string long", hashes), "strings")
    place = F.struct("fragment", "start")
    twice = saved(strings.groupBy("anchor", "string").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                  .where("first <> last").select("anchor", "string"), "twice")
    starts = strings.join(twice, ["anchor", "string"], "left_semi").groupBy("anchor", "fragment").agg(
        F.sort_array(F.collect_set("start")).alias("s"))
    # Starts that follow each other are one span.
    return starts.select("anchor", "fragment", F.expr(f"""
        zip_with(array_except(s, transform(s, x -> x + 1)), array_except(s, transform(s, x -> x - 1)),
                 (a, b) -> struct(a AS a, b + {length}L AS b))""").alias("found"))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """doc_id, ``n_bytes`` of the text in UTF-8, ``n_spans`` removed and ``kept``, the bytes left.

    A string counts as repeated wherever its other start is, in the same text too, and overlaps
    count; all places go. Strings never cross documents. A null text is empty. Rows with the same
    doc_id and text are two places of the same strings."""
    if length < GRAM + 4:
        raise ValueError(f"length must be {GRAM + 4} or more")
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text")).select(
        "doc_id", F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("hash"), F.col("text").cast("binary").alias("text"))
    # Rows that share id and hash have the same text, so what is found in one holds for all.
    texts = saved_in_buckets(texts, "texts", "id", "hash")

    def find(batches):
        for batch in batches:
            for doc, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                for fragment in fragments(text, length):
                    yield doc, key, *fragment

    places = saved(_mapped(texts.select("id", "hash", "text"), "id long, hash long, start long, n long, anchor long, fragment long", find), "fragments")
    shared = places.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("copies"), (F.min("fragment") != F.max("fragment")).alias("mixed")).where("copies > 1")
    # Written first: Spark splits a common anchor in a join, but not where it was just counted.
    places = saved(places.join(saved(shared.select("anchor", "mixed"), "anchors"), "anchor"), "shared")
    different = places.groupBy("anchor", "fragment").agg(
        F.count(F.lit(1)).alias("copies"), F.first("mixed").alias("mixed"), F.min(F.struct("id", "hash", "start", "n")).alias("at"))
    different = saved(different.where("mixed OR copies > 1"), "different")

    # The bytes of one copy of each fragment that must be compared, cut from its document.
    def cuts(chosen: DataFrame) -> DataFrame:
        wanted = chosen.groupBy("at.id", "at.hash").agg(
            F.collect_list(F.struct("anchor", "fragment", "at.start", "at.n")).alias("wanted"))
        return _mapped(texts.join(wanted, ["id", "hash"]).select("text", "wanted"), "anchor long, fragment long, bytes binary", slices)

    def slices(batches):
        for batch in batches:
            for text, parts in zip(*(c.to_pylist() for c in batch.columns)):
                for x in parts:
                    yield x["anchor"], x["fragment"], text[x["start"]:x["start"] + x["n"] + length - 1]

    def compare(batches):
        held, size, last = [], 0, None

        def done():
            for (anchor, fragment, _), spans in zip(held, repeats([x[2] for x in held], length)):
                if spans:
                    yield anchor, fragment, [{"a": a, "b": b} for a, b in spans]

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > SORTED and row[0] != last:
                    yield from done()
                    held, size = [], 0
                if held and row[:2] == held[-1][:2]:
                    continue  # from a document that is given twice
                held.append(row)
                size, last = size + len(row[2]), row[0]
        if held:
            yield from done()

    mixed = different.where("mixed")
    crowded = saved(mixed.groupBy("anchor").agg(F.sum(F.col("at.n") + length - 1).alias("size")).where(F.col("size") > CROWD), "crowded")
    few = cuts(mixed.join(crowded, "anchor", "left_anti")).repartition("anchor").sortWithinPartitions("anchor", "fragment")
    compared = _mapped(few, "anchor long, fragment long, found spans", compare)
    if not crowded.isEmpty():
        compared = compared.union(repeated_strings(cuts(mixed.join(crowded, "anchor", "left_semi")), length))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("a"), (F.col("at.n") + length - 1).alias("b")))
    found = different.where("copies > 1").select("anchor", "fragment", whole.alias("found")).union(
        compared.join(different.where("copies > 1"), ["anchor", "fragment"], "left_anti"))
    spans = places.join(found, ["anchor", "fragment"]).select(
        "id", "hash",
        F.explode(F.transform("found", lambda s: F.struct((s["a"] + F.col("start")).alias("a"), (s["b"] + F.col("start")).alias("b")))).alias("s"))
    spans = spans.groupBy("id", "hash").agg(F.collect_set("s").alias("spans"))

    def remove(batches):
        for batch in batches:
            for doc_id, text, found in zip(*(c.to_pylist() for c in batch.columns)):
                kept, n = cut(text, [(s["a"], s["b"]) for s in found or ()])
                yield doc_id, len(text), n, kept

    return _mapped(texts.join(spans, ["id", "hash"], "left").select("doc_id", "text", "spans"),
                   "doc_id long, n_bytes long, n_spans long, kept binary", remove)
