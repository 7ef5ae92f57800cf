"""What micro-batches write, kept so that readers open few folders however long a stream runs.

Each batch writes a folder ``NAME/batch_id=B``. Of every MERGE_EVERY batches the last one merges
their outputs into one folder below ``_merged/NAME``, of as many merged folders the last merges
those, and so on. Readers take the largest merged folders first, then the batches after them.
Every write goes to a new ``attempt=`` folder, and readers take the latest that is whole: a
replayed batch replaces its outputs, merged ones included, and nothing is deleted."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane import storage

#: Batches, or merged folders, that are merged into one; and how often over.
MERGE_EVERY, LEVELS = 100, 4


def _attempts(spark: SparkSession, folder: str) -> list[str]:
    """The latest whole write below each of the folders that a pattern names."""
    latest = {p.rsplit("/", 2)[0]: p.rsplit("/", 1)[0] for p in storage.glob(spark, f"{folder}/attempt=*/_SUCCESS")}
    return list(latest.values())


def _write(df: DataFrame, folder: str) -> None:
    df.write.mode("errorifexists").parquet(f"{folder}/{storage.version_name('attempt=')}")


def write_batch_output(df: DataFrame, root: str, name: str, batch_id: int, published: bool = False) -> None:
    """Write the output of one micro-batch below ``root/name/batch_id=<id>``.

    With ``published`` (a topic other jobs consume) a batch that is written is not written
    again: the replay reads the same input files and would publish the same messages twice."""
    folder = f"{root.rstrip('/')}/{name}/batch_id={batch_id}"
    if not published or not _attempts(df.sparkSession, folder):
        _write(df, folder)


def _merged(root: str, name: str, level: int, last: int | str) -> str:
    return f"{root.rstrip('/')}/_merged/{name}/level={level}/last={last}"


def _any_of(numbers: range) -> str:
    return "{" + ",".join(map(str, numbers)) + "}"


def _read(spark: SparkSession, root: str, name: str, batches: list[str], merged: list[str]) -> DataFrame | None:
    rows = [spark.read.parquet(*merged)] if merged else []
    if batches:
        single = spark.read.option("basePath", f"{root.rstrip('/')}/{name}").parquet(*batches).drop("attempt")
        rows.append(single.withColumn("batch_id", F.col("batch_id").cast("long")))
    return rows[0].unionByName(rows[-1]) if len(rows) == 2 else rows[0] if rows else None


def merge_outputs(spark: SparkSession, root: str, name: str, batch_id: int,
                  combine: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """To be called at the end of every batch: merges outputs when their number is full.
    ``combine`` may reduce the merged rows, such as to the newest of each key."""
    span = 1
    for level in range(1, LEVELS + 1):
        if (batch_id + 1) % (span * MERGE_EVERY):
            break
        members = _any_of(range(batch_id - span * (MERGE_EVERY - 1), batch_id + 1, span))
        folders = _attempts(spark, f"{root.rstrip('/')}/{name}/batch_id={members}" if level == 1 else _merged(root, name, level - 1, members))
        rows = _read(spark, root, name, *((folders, []) if level == 1 else ([], folders)))
        folder = _merged(root, name, level, batch_id)
        if rows is not None:
            _write(combine(rows), folder)
        if not storage.exists(spark, f"{folder}/_DONE"):
            storage.touch(spark, f"{folder}/_DONE")
        span *= MERGE_EVERY


def output_folders(spark: SparkSession, root: str, name: str) -> tuple[list[str], list[str]]:
    """The folders that together hold all output: those of single batches, and merged ones."""
    merged, first = [], 0
    for level in range(LEVELS, 0, -1):
        span = MERGE_EVERY ** level
        while storage.exists(spark, f"{(folder := _merged(root, name, level, first + span - 1))}/_DONE"):
            merged += _attempts(spark, folder)
            first += span
    rest = _any_of(range(first, first + MERGE_EVERY)) if first else "*"
    return _attempts(spark, f"{root.rstrip('/')}/{name}/batch_id={rest}"), merged


def read_batch_output(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """All micro-batch outputs of ``name``, with ``batch_id`` as a column first.
    Without any output the result is an empty table of ``schema``."""
    rows = _read(spark, root, name, *output_folders(spark, root, name))
    if rows is None:
        if schema is None:
            raise FileNotFoundError(f"no output {name} in {root}")
        return spark.createDataFrame([], f"batch_id bigint, {schema}")
    return rows.select("batch_id", *[c for c in rows.columns if c != "batch_id"])
