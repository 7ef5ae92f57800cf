import tracemalloc
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from skylane.llm import packing
from skylane.llm.tokens import Encoder, vocabulary
from tests.llm.rows import SCHEMA, make, odd_rows, random_texts


@pytest.mark.parametrize("as_text", [False, True])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_those_of_the_whole_text(name, as_text):
    texts = random_texts(7, 300, 30, ["The", "it's", "x", "1234", "É", "é", "́", "!?", "<|endoftext|>", "\0", "İ"], [" ", " ", "\n", "  ", "\n\n", " \n", "\t", "\x1c", "\xa0", ""])
    plain = Tokenizer.from_file(vocabulary(name))
    plain.encode_special_tokens = as_text
    own = Encoder(vocabulary(name), as_text)
    for _ in range(2):
        got = own.encode([*texts, None])
        assert [np.frombuffer(x, "<u4").tolist() for x in got] == [plain.encode(t, add_special_tokens=False).ids for t in texts] + [[]]


def test_pieces_hold_every_id_once_without_padding(spark):
    texts = random_texts(8, 200, 200, ["word", "longer", "é", "x1"], " ")
    rows = make(texts) + odd_rows()
    got = packing.pack(spark.createDataFrame(rows, SCHEMA).repartition(3), vocabulary("word_bpe_49k.json"), 1, 256).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r["ids"]) == 4 * r["length"]
        documents[r["doc_id"]].append((r["start"], bytes(r["ids"]), r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        total = 0
        for offset, length in sorted(pieces):
            assert offset == total
            total += length
        assert total <= 256 and total & (total - 1) == 0
    ids = Encoder(vocabulary("word_bpe_49k.json")).encode([r[1] for r in rows])
    for row, own in zip(rows, ids):
        if row[0] != 903:  # given twice
            pieces = sorted(documents[row[0]])
            assert b"".join(p[1] for p in pieces) == own + b"\1\0\0\0"
            assert {p[2] for p in pieces} == {len(own) // 4 + 1}
    assert packing.pack(spark.createDataFrame([], SCHEMA), vocabulary("word_bpe_49k.json"), 1).count() == 0


def test_open_sequences_keep_pieces_alone():
    documents = ((bytes(400_000), 100_001) for _ in range(1000))  # 100,001 ends in a piece of one
    tracemalloc.start()
    assert sum(size for _, _, size, *_ in packing.fill(documents, 2048, lambda ids, a, b: ids[4 * a:4 * b])) == 100_001_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20_000_000


def test_capacity_is_a_power_of_two():
    with pytest.raises(ValueError):
        list(packing.fill([], 100))
