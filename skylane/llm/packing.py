"""Packs tokenized documents into training sequences of a fixed capacity.

Lengths fall into classes whose sizes are the capacity divided by 1, 2, 4, 8 and so on. A
document is cut into one piece for each binary digit of its length, so every piece has the
exact size of its class, and a sequence of class ``capacity / k`` takes exactly k pieces:
full sequences have no padding. Each task fills its own sequences as it reads, so nothing
is shuffled, and holds one open sequence per class. What is open at its end is closed in
lengths that are powers of two, which need no padding either.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from skylane.llm.tokens import ID, encoder

#: Sequences that one task can number.
PER_TASK = 1 << 36


def fill(documents: Iterable[tuple], capacity: int, cut: Callable = lambda document, start, end: document) -> Iterator[tuple]:
    """(cut, start, length, sequence, offset) of every piece of (document, length) pairs. ``cut``
    takes out of a document what a piece keeps of it while its sequence is open."""
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    open_: dict[int, list[tuple]] = {1 << j: [] for j in range(capacity.bit_length())}
    sequence = 0
    for document, length in documents:
        start = 0
        while start < length:
            size = min(capacity, 1 << ((length - start).bit_length() - 1))
            pieces = open_[size]
            pieces.append((cut(document, start, start + size), start, size))
            start += size
            if len(pieces) * size == capacity:
                yield from ((*piece, sequence, k * size) for k, piece in enumerate(pieces))
                pieces.clear()
                sequence += 1
    for size, pieces in open_.items():
        while pieces:
            n = 1 << (len(pieces).bit_length() - 1)
            yield from ((*piece, sequence, k * size) for k, piece in enumerate(pieces[:n]))
            del pieces[:n]
            sequence += 1


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, names_as_text: bool = False) -> DataFrame:
    """One row per piece: doc_id, ``start`` in its document, ``length``, ``ids`` (little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    ``end_id`` ends every document, so a null or empty text is one piece of one id. Rows are
    packed one by one, whether or not their doc_id is null or repeated; other columns are
    ignored. ``tokenizer`` is the path of a tokenizers file on the workers. With
    ``names_as_text`` the names of special tokens in a text are read as text."""
    end = int(end_id).to_bytes(ID.itemsize, "little")
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, first = encoder(tokenizer, names_as_text), TaskContext.get().partitionId() * PER_TASK

        def lengths():
            for batch in batches:
                keys, texts = batch.column(0).to_pylist(), batch.column(1)
                for k in range(0, len(keys), 500):
                    for key, ids in zip(keys[k:k + 500], own.encode(texts[k:k + 500].to_pylist())):
                        yield (key, ids + end), len(ids) // ID.itemsize + 1

        rows, held = [], 0

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([
                pa.array(c, pa.binary() if name == "ids" else pa.int64()) for name, c in zip(names, zip(*rows))], names)

        def cut(document, start, end):
            key, ids = document
            return key, ids[start * ID.itemsize:end * ID.itemsize], len(ids) // ID.itemsize

        for (key, ids, tokens), start, length, sequence, offset in fill(lengths(), capacity, cut):
            rows.append((key, start, length, ids, tokens, first + sequence, offset))
            held += length
            if len(rows) >= 20_000 or held >= 2_000_000:
                yield batch_of(rows)
                rows, held = [], 0
        if rows:
            yield batch_of(rows)

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(run, schema)
