"""Groups the spellings of a word: each rare one gets the common word that it is one letter from.

Words are arranged in a trie by how many letters they have of each letter group, one group a
level. A word one edit away has one letter more in some group, one less, or both, so a search
goes down the trie depth first with a surplus and a deficit of one each to spend. Words at the
leaves it reaches are compared letter by letter.

The trie's first levels, after the number of letters, deal the words over tasks: a word is sent
to each branch that its search may enter, and the task that holds the branch searches on. A
branch of very many words is dealt out in parts, each of which all its searches visit.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from skylane.llm.tables import saved

#: Letter groups (code points modulo this number), and those of them that deal words over tasks.
GROUPS, DEALT = 12, 3
#: Words of a branch that one task holds at a time.
CROWD = 20_000
#: Different words that a task counts before it hands the counts on.
COUNTED = 300_000
#: Letters, A-Z already in lower case.
RUN = "[a-zÀ-ÿ]"
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def lower(text: str | None) -> str:
    """The text with A-Z in lower case, and nothing else changed."""
    return (text or "").encode().translate(LOWER).decode()


def count_words(docs: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and its number of places ``n``, for every word of enough letters and places.
    Words are unbroken runs of Latin letters; a null text has none."""
    shape = re.compile(f"{RUN}{{{min_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(shape.findall(lower(text.as_py())))
                if len(counts) > COUNTED:
                    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    found = docs.select(docs["text"]).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_counts(word: str) -> list[int]:
    """How many letters the word has of each group."""
    counts = [0] * GROUPS
    for letter in word:
        counts[ord(letter) % GROUPS] += 1
    return counts


def branches(word: str) -> Iterator[tuple[str, int, int]]:
    """The branches where the word's search goes on, its own first, with the surplus and the
    deficit that it can still spend there. A surplus is spent before a deficit, so of two words
    just one finds the other, but for words with equal counts."""
    top = letter_counts(word)[:DEALT]
    name = lambda letters: f"{letters}:{':'.join(map(str, top))}"
    size = len(word)
    yield name(size), 1, 1
    yield name(size + 1), 1, 0
    for i in range(DEALT):
        top[i] += 1
        yield name(size), 0, 1
        yield name(size + 1), 0, 0
        for j in range(i + 1, DEALT):
            if top[j]:
                top[j] -= 1
                yield name(size), 0, 0
                top[j] += 1
        top[i] -= 1


def search(node: dict | list, counts: list[int], level: int, surplus: int, deficit: int) -> Iterator[tuple[bool, list[tuple[str, int]]]]:
    """All leaves that the budget reaches, if it is spent whole or not at all, and whether the
    words there have equal counts (it is not spent), so that they find this word as well."""
    if level == GROUPS:
        if surplus == deficit:
            yield surplus > 0, node
        return
    count = counts[level]
    if count in node:
        yield from search(node[count], counts, level + 1, surplus, deficit)
    if surplus:
        if count + 1 in node:
            yield from search(node[count + 1], counts, level + 1, 0, deficit)
    elif deficit and count - 1 in node:
        yield from search(node[count - 1], counts, level + 1, 0, 0)


def one_edit(a: str, b: str) -> bool:
    """Whether b is a with one letter replaced or put in."""
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a != b and a[i + (len(a) == len(b)):] == b[i + 1:]


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of words one edit apart, once, with their counts: (a, n_a, b, n_b)."""
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([next(branches(w))[0] for w in batch.column(0).to_pylist()], pa.string())], ["branch"])

    crowded = words.select("word").mapInArrow(own, "branch string").groupBy("branch").count().where(F.col("count") > CROWD)
    # At most one entry for CROWD words.
    parts = {branch: -(-n // CROWD) for branch, n in crowded.collect()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 5000):
                rows = []
                for word, n in zip(*(c.to_pylist() for c in batch.slice(k, 5000).columns)):
                    for i, (branch, surplus, deficit) in enumerate(branches(word)):
                        among = parts.get(branch, 1)
                        if i == 0:
                            rows.append((branch, zlib.crc32(word.encode()) % among, False, word, n, 0, 0))
                        rows.extend((branch, part, True, word, n, surplus, deficit) for part in range(among))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), dealt_types)], dealt_names)

    dealt_names = ["branch", "part", "searches", "word", "n", "surplus", "deficit"]
    dealt_types = [pa.string(), pa.int32(), pa.bool_(), pa.string(), pa.int64(), pa.int32(), pa.int32()]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, trie = None, {}
        for batch in batches:
            pairs = []
            for branch, part, searches, word, n, surplus, deficit in zip(*(c.to_pylist() for c in batch.columns)):
                if (branch, part) != place:
                    place, trie = (branch, part), {}
                counts = letter_counts(word)
                if searches:
                    pairs.extend((word, n, other, m) for mutual, leaf in search(trie, counts, DEALT, surplus, deficit)
                                 for other, m in leaf if (not mutual or word < other) and one_edit(word, other))
                    continue
                node = trie
                for count in counts[DEALT:-1]:
                    node = node.setdefault(count, {})
                node.setdefault(counts[-1], []).append((word, n))
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*pairs)], ["a", "n_a", "b", "n_b"])

    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = words.select("word", "n").mapInArrow(deal, "branch string, part int, searches boolean, word string, n long, surplus int, deficit int")
    # A branch's words come before the searches in it.
    return dealt.repartition(tasks, "branch", "part").sortWithinPartitions("branch", "part", "searches").mapInArrow(
        find, "a string, n_a long, b string, n_b long")


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Every row of ``words`` (different ``word``, count ``n``) with its number of near words
    ``n_near``, the most frequent of them as ``form`` if that is at least ``ratio`` times as
    frequent (its count is ``form_n``), and the ``root`` to which forms lead in the end.

    Of equally frequent near words the first in code-point order counts. A word without a form
    is its own root. Forms become more frequent by the ratio, so the way to a root is short."""
    if ratio < 2:
        raise ValueError("ratio must be 2 or more")
    words = saved(words.select("word", "n"), "words")
    both = near_words(words).select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.struct((-F.col("n_b")).alias("rank"), F.col("b").alias("form")).alias("near")),
        F.struct(F.col("b").alias("word"), F.struct((-F.col("n_a")).alias("rank"), F.col("a").alias("form")).alias("near")))))
    near = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("near"))
    enough = -F.col("near.rank") >= ratio * F.col("n")
    formed = saved(words.join(near, "word", "left").select(
        "word", F.when(enough, F.col("near.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, -F.col("near.rank")).alias("form_n")), "forms")

    way = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        after = way.select(F.col("word").alias("root"), F.col("root").alias("next"))
        way = saved(way.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if way.where("moved").isEmpty():
            break
        way = way.select("word", "root")
    return formed.join(way, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
