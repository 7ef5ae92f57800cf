"""Writes the token ids of documents to compact binary files, and reads them back.

A file holds the documents of a range of doc_ids, in order, as a sequence of records: an 8-byte
mark, the sizes of what follows, a checksum, and the body. ``ids`` records are blocks of the range
coder and restart its state, so a damaged block harms no other; ``docs`` records name the
documents whose ids the blocks before them hold, with their numbers of ids.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from skylane.llm import range_coder
from skylane.llm.tokens import ID, encoder

IDS, DOCS, END = b"tok\x00ids\x02", b"tok\x00docs", "\r\n"
#: Mark, entries, bytes of the body, crc32 of the ids or of the body.
HEAD = struct.Struct("<8sIII")
#: A document: whether it has a doc_id, the doc_id, its number of ids.
DOC = np.dtype([("named", "?"), ("doc_id", "<i8"), ("n", "<u4")])
#: Ids that are coded at once.
GROUP = range_coder.BLOCK * range_coder.LANES


def group_records(docs: list[tuple[int | None, int]], ids: np.ndarray) -> Iterator[bytes]:
    """The records of some whole documents."""
    blocks = [ids[k:k + range_coder.BLOCK] for k in range(0, len(ids), range_coder.BLOCK)]
    for k in range(0, len(blocks), range_coder.LANES):
        part = blocks[k:k + range_coder.LANES]
        for block, body in zip(part, range_coder.encode(part)):
            yield HEAD.pack(IDS, len(block), len(body), zlib.crc32(block.astype(ID).tobytes())) + body
    body = zlib.compress(np.array([(d is not None, d or 0, n) for d, n in docs], DOC).tobytes())
    yield HEAD.pack(DOCS, len(docs), len(body), zlib.crc32(body)) + body


def read_documents(content: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """doc_id and ids of each document of a file."""
    at, coded, sizes, sums = 0, [], [], []
    while at < len(content):
        mark, n, size, crc = HEAD.unpack_from(content, at)
        body = content[at + HEAD.size:at + HEAD.size + size]
        at += HEAD.size + size + len(END)
        if mark not in (IDS, DOCS) or len(body) < size or mark == DOCS and zlib.crc32(body) != crc:
            raise ValueError("a record of a token file is damaged")
        if mark == IDS:
            coded.append(body)
            sizes.append(n)
            sums.append(crc)
            continue
        blocks = [b.astype(ID) for k in range(0, len(coded), range_coder.LANES)
                  for b in range_coder.decode(coded[k:k + range_coder.LANES], sizes[k:k + range_coder.LANES])]
        if [zlib.crc32(b.tobytes()) for b in blocks] != sums:
            raise ValueError("a block of a token file does not match its checksum")
        ids, start = np.concatenate(blocks), 0
        for named, doc_id, length in np.frombuffer(zlib.decompress(body), DOC).tolist():
            yield doc_id if named else None, ids[start:start + length]
            start += length
        coded, sizes, sums = [], [], []


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Writes the ids of all texts, each with end_id behind it, to a new folder. The names of
    the files follow their doc_ids; a null text is empty, null doc_ids come first, and documents
    with the same doc_id are in the order of their texts' hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held, parts, size = encoder(tokenizer), [], [], 0
        records = lambda: pa.RecordBatch.from_arrays([pa.array(
            list(group_records(held, np.concatenate(parts))), pa.binary())], ["record"])
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1)
            for k in range(0, len(keys), 3000):
                ids, sizes = own.encode_column(texts[k:k + 3000])
                held += zip(keys[k:k + 3000], (sizes + 1).tolist())
                parts.append(np.insert(ids, np.cumsum(sizes), end_id))
                size += len(parts[-1])
                if size >= GROUP:
                    yield records()
                    held, parts, size = [], [], 0
        if held:
            yield records()

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    records = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, "record binary")
    # The text writer leaves the bytes as they are; its line ends close the records.
    records.select(F.col("record").cast("string")).write.option("lineSep", END).text(folder)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """file, ``place`` in it, doc_id, ``before`` (ids that precede it in its file), ``ids`` as
    little-endian unsigned 32-bit integers."""
    schema = "file string, place long, doc_id long, before long, ids binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(*(c.to_pylist() for c in batch.columns)):
                rows, before, held = [], 0, 0
                for place, (doc_id, ids) in enumerate(read_documents(content)):
                    rows.append((file, place, doc_id, before, ids.tobytes()))
                    before += len(ids)
                    held += len(ids)
                    if held > 2_000_000 or len(rows) >= 20_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = [x.split()[0] for x in schema.split(", ")]
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(run, schema)


def with_starts(documents: DataFrame) -> DataFrame:
    """Adds ``start``, the number of ids in all documents before, from file, before and n_tokens.
    Only one row per file is brought into order."""
    totals = documents.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    ahead = Window.orderBy(F.regexp_extract("file", r"part-(\d+)", 1).cast("long")).rowsBetween(Window.unboundedPreceding, -1)
    files = totals.select("file", F.coalesce(F.sum("total").over(ahead), F.lit(0)).alias("files_before"))
    return documents.join(files, "file").withColumn("start", F.col("files_before") + F.col("before"))
