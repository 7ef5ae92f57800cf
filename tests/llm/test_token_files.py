import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skylane.llm import range_coder, token_files
from skylane.llm.tokens import Encoder, vocabulary
from tests.llm.rows import SCHEMA, make, odd_rows, random_texts


def test_blocks_come_back_as_they_were():
    chance = np.random.default_rng(1)
    blocks = [chance.integers(0, 1 << int(chance.integers(1, 17)), int(n)) for n in chance.integers(1, 4097, 40)]
    blocks += [np.zeros(4096, int), np.full(1, 65535), np.tile([5, 900, 70], 1365)]
    coded = range_coder.encode(blocks)
    assert all((a == b).all() for a, b in zip(blocks, range_coder.decode(coded, list(map(len, blocks))), strict=True))
    assert len(coded[40]) < 200 and len(coded[42]) < 400
    with pytest.raises(ValueError):
        range_coder.encode([np.array([1 << 16])])


def test_files_hold_all_ids_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "GROUP", 500)
    rows = make(random_texts(9, 150, 90, ["the", "words", "é", "!"], " \n"), 1000)[::-1] + odd_rows()
    path = vocabulary("byte_bpe_50k.json")
    token_files.write(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{scratch}/t", path, 0)
    found = token_files.read(spark, f"{scratch}/t").withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))
    got = sorted(token_files.with_starts(found).collect(), key=lambda r: r["start"])
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    ids = [x + b"\0\0\0\0" for x in Encoder(path).encode([r[1] for r in ordered])]
    assert [(r["doc_id"], bytes(r["ids"])) for r in got] == [(r[0], x) for r, x in zip(ordered, ids)]
    assert [r["start"] for r in got] == [sum(map(len, ids[:k])) // 4 for k in range(len(ids))]


def test_damage_is_reported():
    whole = b"".join(r + b"\r\n" for r in token_files.group_records([(1, 3), (None, 2)], np.array([4, 5, 6, 7, 8])))
    assert [(d, ids.tolist()) for d, ids in token_files.read_documents(whole)] == [(1, [4, 5, 6]), (None, [7, 8])]
    for at in 12, 22, len(whole) - 6:
        broken = bytearray(whole)
        broken[at] ^= 1
        with pytest.raises((ValueError, zlib.error)):
            list(token_files.read_documents(bytes(broken)))


def test_an_empty_table_has_no_documents(spark, scratch):
    token_files.write(spark.createDataFrame([], SCHEMA), f"{scratch}/t", vocabulary("byte_bpe_50k.json"), 0)
    assert token_files.read(spark, f"{scratch}/t").count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_columns_get_the_ids_of_whole_texts(name):
    texts = ["", None, "a", " a, b.", "a ", "\n", "one\n\ntwo", "don't  stop", "Über  été, ça.", "12,5 % x\ty", "a <|endoftext|> b", "你好, é."]
    texts += random_texts(3, 50, 40, ["the", "words,", "é.", "!", "x.y"], " \n")
    own = Encoder(vocabulary(name))
    ids, sizes = own.encode_column(pa.array(texts, pa.string())[1:])
    expected = [own.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts[1:]]
    assert sizes.tolist() == list(map(len, expected)) and ids.tolist() == sum(expected, [])
