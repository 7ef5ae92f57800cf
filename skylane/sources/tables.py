"""Parquet tables of a table folder, one ``<name>.parquet`` each."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from skylane import storage


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``. Parquet keeps filters and column pruning
    pushed into the scan."""
    return spark.read.parquet(table_path(folder, name))


def table_fingerprint(spark: SparkSession, path: str) -> str:
    """Short hash of what tells one state of a table from another: its path, the size and number
    of its files, and when it last changed."""
    stamp = (path, *storage.size(spark, path), storage.changed(spark, path))
    return hashlib.sha1(repr(stamp).encode()).hexdigest()[:16]
