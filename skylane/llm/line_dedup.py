"""Deletes runs of lines that already stood somewhere earlier.

A run is repeated when at least ``min_lines`` consecutive lines, or fewer that have at least
``min_words`` words together, are equal to lines of an earlier place (a smaller doc_id, or
further up in the same document). So a long paragraph on one line counts.

Every such run is hashed whole and grouped with its equals; a longer repeated run is the union
of those in it. Of the hashes of short line groups, the smallest in a run is its fingerprint
(winnowing), which equal runs share for certain. Runs whose fingerprint is found once are
dropped before the grouping. Matches are not extended from a fingerprint's first place: a run
may agree with a later place for longer than with the first.

All groups are reduced to their first place before anything is joined, so a passage that
half the corpus shares costs no more than one that two documents share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Lines of one fingerprint.
SEED_LINES = 2
BLANKS = " \t\x0b\f\r"


def _runs(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Every run of min_lines lines, and every shorter one of min_words words or more: its
    place, its lines' numbers, two hashes of its text and the fingerprint that stands for it."""
    numbered = docs.select(
        F.col("doc_id"), F.xxhash64("text").alias("text_hash"),
        F.expr(rf"""filter(transform(split(text, '\n'), (x, i) ->
            struct(i AS line, trim(BOTH '{BLANKS}' FROM x) AS body)), x -> x.body <> '')""").alias("lines"))
    hashed = numbered.where(F.size("lines") > 0).select(
        "doc_id", "text_hash", F.expr("transform(lines, x -> x.line)").alias("line"),
        F.expr("transform(lines, x -> xxhash64(x.body))").alias("h"),
        F.expr("transform(lines, x -> xxhash64(1, x.body))").alias("g"),
        F.expr(f"transform(lines, x -> size(split(x.body, '[{BLANKS}]+')))").alias("words"))
    starts = lambda n: f"slice(h, 1, greatest(size(h) - {n - 1}, 0))"
    each = lambda name, n: ", ".join(f"{name}[i + {k}]" for k in range(n))
    seeded = hashed.select("*", F.expr(f"transform({starts(SEED_LINES)}, (x, i) -> xxhash64({each('h', SEED_LINES)}))").alias("s"))

    def of(n: int) -> str:
        """The runs of n lines."""
        # least() of the seeds in a run is the window's minimum; a run without a seed is its own.
        chosen = each("s", n - SEED_LINES + 1) if n >= SEED_LINES else f"xxhash64({each('h', n)})"
        chosen = f"least({chosen})" if n > SEED_LINES else chosen
        places = f"transform({starts(n)}, (x, i) -> i)"
        if n < min_lines:
            places = f"filter({places}, i -> {each('words', n).replace(', ', ' + ')} >= {min_words})"
        return f"""transform({places}, i -> struct(
            line[i] AS first_line, slice(line, i + 1, {n}) AS run_lines,
            {chosen} AS fingerprint, xxhash64({each('h', n)}) AS hash_1, xxhash64({each('g', n)}) AS hash_2))"""

    return seeded.select("doc_id", "text_hash", F.expr(f"inline(concat({', '.join(map(of, range(1, min_lines + 1)))}))"))


def repeated_lines(docs: DataFrame, min_lines: int = 3, min_words: int = 50) -> DataFrame:
    """doc_id, text_hash and ``deleted``, the numbers from 0 of the lines to delete, for
    every document that has some."""
    if min_lines < SEED_LINES:
        raise ValueError(f"min_lines must be {SEED_LINES} or more")
    runs = _runs(docs, min_lines, min_words)
    place = F.struct("doc_id", "text_hash", "first_line")
    shared = (runs.groupBy("fingerprint").agg(F.min(place).alias("first"), F.max(place).alias("last"))
              .where("first <> last").select("fingerprint"))
    near = runs.join(shared, "fingerprint")
    first = (near.groupBy("hash_1", "hash_2").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where("first <> last").select("hash_1", "hash_2", "first"))
    later = near.join(first, ["hash_1", "hash_2"]).where(place != F.col("first"))
    return (later.select("doc_id", "text_hash", F.explode("run_lines").alias("line"))
            .groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("deleted")))


def delete_repeated_runs(docs: DataFrame, min_lines: int = 3, min_words: int = 50) -> DataFrame:
    """The documents without the lines of later repeated runs, and their number of
    deleted lines as ``n_deleted_lines`` (which replaces an input column of that name).

    Lines are compared without blanks at their ends; lines of blanks alone don't count and
    stay. One place of every line stays. Rows with the same doc_id and text are one document
    and get the same result. A text with nothing to delete stays as it is, null included;
    one that is deleted whole becomes empty."""
    found = repeated_lines(docs, min_lines, min_words)
    found = found.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "deleted")
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    joined = rows.join(found, F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("row.text") == F.col("hash")), "left")
    kept = F.expr(r"""
        CASE WHEN deleted IS NULL THEN row.text ELSE array_join(transform(
            array_except(sequence(0, size(split(row.text, '\n')) - 1), deleted),
            i -> get(split(row.text, '\n'), i)), '\n') END""")
    others = [F.col("row")[c].alias(c) if c != "text" else kept.alias(c) for c in docs.columns if c != "n_deleted_lines"]
    return joined.select(*others, F.coalesce(F.size("deleted"), F.lit(0)).cast("long").alias("n_deleted_lines"))
