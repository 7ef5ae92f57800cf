"""Seeded row sampling, and fold assignment by hash.

A sample draws every row independently, exact repeats of a row included: a draw
is a hash of the seed, the row and its number among its repeats. So the same seed
gives the same sample however the rows lie in files and partitions. A fold is
a hash of the seed and the whole row, so repeats of a row share their fold and
no row is tested by a tree that has learnt from its copy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MASK = (1 << 53) - 1
#: Repeats of a row that are numbered at a time.
CHUNK = 10_000


def row_draw(df: DataFrame, seed, columns: Sequence[str] | None = None) -> Column:
    """Uniform draw in [0, 1) from the hash of ``seed`` and the row's columns."""
    cols = [F.col(f"`{c}`") for c in (columns or df.columns)]
    h = F.xxhash64(F.lit(str(seed)), *cols)
    return (h.bitwiseAND(F.lit(_MASK)).cast(T.DoubleType()) / F.lit(float(1 << 53)))


def stratified_sample(df: DataFrame, by: str, fractions: Mapping[float, float], seed: int) -> DataFrame:
    """Keep each row of class ``by`` with its class's probability (classes not
    listed are dropped). Repeats of a row are counted before they are drawn one
    by one, in chunks, so a row that is repeated very often stays small."""
    share = F.create_map(*[F.lit(x) for cls, frac in fractions.items() for x in (float(cls), float(frac))])
    repeats = df.where(F.coalesce(share[F.col(by)], F.lit(0.0)) > 0).groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(
        F.count(F.lit(1)).alias("_copies"))
    chunks = repeats.withColumn("_chunk", F.explode(F.expr(f"sequence(0, (_copies - 1) DIV {CHUNK})")))
    numbered = chunks.withColumn("_copy", F.explode(F.expr(
        f"sequence(_chunk * {CHUNK}, least(_copies, (_chunk + 1) * {CHUNK}) - 1)")))
    draw = row_draw(numbered, f"sample:{seed}", [*df.columns, "_copy"])
    return numbered.where(draw < share[F.col(by)]).select(*[F.col(f"`{c}`") for c in df.columns])


def with_fold(df: DataFrame, folds: int, seed, out: str = "fold",
              columns: Sequence[str] | None = None) -> DataFrame:
    """Assign each row a fold in 0..folds-1 from a hash salted apart from the
    sample's, so folds and sample are independent."""
    draw = row_draw(df, f"fold:{seed}", columns)
    return df.withColumn(out, F.least(F.floor(draw * folds), F.lit(folds - 1)).cast(T.IntegerType()))
