"""Near copies by SimHash fingerprints that differ in a few bits.

A fingerprint is split into blocks. Two that differ in ``max_bits`` bits at most agree in all
blocks but that many, so they meet under the key of some choice of agreeing blocks, and only
fingerprints under one key are compared. Equal fingerprints are one from the start.

A key's group is not turned into pairs. Its links are grown from one fingerprint outwards:
each leaves the rest as soon as it is linked, so n close fingerprints give n - 1 links. A key
that is very common is dealt out again by more and smaller blocks.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from skylane.llm.components import components
from skylane.llm.tables import saved

SEED = 42
#: Blocks beyond max_bits: so many agree for certain. First for all, then for crowded keys.
AGREEING = (3, 8)
#: Fingerprints under a key that are compared in one task.
CROWD = 20_000
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, n_words: int) -> int:
    """64 bits, each set if it is set in over half the hashes of the text's word shingles."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts, ends = [0, *(ends[:-1] + 1).tolist()], ends[min(n_words, len(words)) - 1:].tolist()
    digest, set_ = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for k in range(0, len(ends), 50_000):
        part = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts[k:k + 50_000], ends[k:k + 50_000])])
        set_ += np.unpackbits(np.frombuffer(part, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_ > len(ends)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, n_words: int = 4) -> DataFrame:
    """doc_id and ``fingerprint`` of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), n_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(run, "doc_id long, fingerprint long")


def grow_links(group: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected within a group of different fingerprints."""
    rest = group.astype(np.int64).view(np.uint64)
    while rest.size > 1:
        edge, rest = [rest[0]], rest[1:]
        while edge and rest.size:
            one = edge.pop()
            close = np.bitwise_count(rest ^ one) <= max_bits
            if close.any():
                found, rest = rest[close], rest[~close]
                edge.extend(found)
                yield np.full(found.size, one), found


def _blocks(n: int) -> list[int]:
    """Masks that split 64 bits into n blocks."""
    cuts = [64 * k // n for k in range(n + 1)]
    return [((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs (a, b) that connect all ``fingerprint`` values (each given once) within max_bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [pair for group in batch.column(0) for pair in grow_links(group.values.to_numpy(), max_bits)]
            if pairs:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(side).view(np.int64)) for side in zip(*pairs)], ["a", "b"])

    found, last = [], AGREEING[-1]
    for agreeing in AGREEING:
        masks = [_signed(sum(chosen)) for chosen in itertools.combinations(_blocks(max_bits + agreeing), agreeing)]
        keyed = prints.select("fingerprint", F.explode(F.array(*map(F.lit, masks))).alias("mask")).select(
            "fingerprint", "mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"))
        shared = keyed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        if agreeing != last:
            shared = saved(shared, "keys")
            crowded = shared.where(F.col("n") > CROWD)
            shared = shared.where(F.col("n") <= CROWD)
        groups = keyed.join(shared, ["mask", "key"]).groupBy("mask", "key").agg(F.collect_list("fingerprint").alias("group"))
        found.append(groups.select("group").mapInArrow(run, "a long, b long"))
        if agreeing == last or crowded.isEmpty():
            break
        prints = saved(keyed.join(crowded, ["mask", "key"], "left_semi").select("fingerprint").distinct(), "crowd")
    return functools.reduce(DataFrame.union, found)


def near_copies(docs: DataFrame, n_words: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, ``fingerprint`` and ``component_id``, the smallest doc_id that is reachable over
    fingerprints within max_bits of each other, for every row.

    Words are what blanks separate, with A-Z in lower case; a text of fewer than n_words words
    is one shingle, and all without words (null, empty) share fingerprint zero. Rows without
    doc_id get their group's component_id, or null if no row of the group has one."""
    prints = saved(fingerprints(docs, n_words), "fingerprints")
    each = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = components(links(each.select("fingerprint"), max_bits))
    rooted = each.join(roots, each["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, n_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group of near copies with its own columns: the one with the smallest
    doc_id, then the smallest hash of its text. Rows without doc_id come last in this order."""
    text_hash = F.xxhash64("text")
    # Texts are grouped by their hashes, which every row has, other than a doc_id of its own.
    groups = near_copies(docs.select(text_hash.alias("doc_id"), "text"), n_words, max_bits).select(
        F.col("doc_id").alias("text_hash"), "component_id").distinct()
    place = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"), text_hash.alias("hash"))
    each = docs.groupBy(text_hash.alias("text_hash")).agg(F.min(place).alias("first"))
    first = each.join(groups, "text_hash").groupBy("component_id").agg(F.min("first").alias("first")).select("first.*")
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), text_hash.alias("text_hash"))
    kept = rows.join(first, F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left_semi")
    rank = F.row_number().over(Window.partitionBy("row.doc_id", "text_hash").orderBy("text_hash"))
    return kept.select("row", rank.alias("rank")).where("rank = 1").select("row.*")
