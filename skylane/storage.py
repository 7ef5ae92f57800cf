"""Small file-system helpers over Hadoop's FileSystem API, so they work for any
storage Spark reads (local, HDFS, object stores)."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Bytes and number of all files below a path, added up by the file system."""
    p, fs = _fs(spark, path)
    summary = fs.getContentSummary(p)
    return summary.getLength(), summary.getFileCount()


def changed(spark: SparkSession, path: str) -> int:
    """When a file or folder last changed."""
    p, fs = _fs(spark, path)
    return fs.getFileStatus(p).getModificationTime()


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern, sorted; empty when nothing matches."""
    p, fs = _fs(spark, pattern)
    found = fs.globStatus(p)
    return sorted(s.getPath().toString() for s in (found or []))


def version_name(prefix: str) -> str:
    """A new name that sorts after every earlier one: time first, then a
    random suffix."""
    return f"{prefix}{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file (and its parent folders)."""
    p, fs = _fs(spark, path)
    fs.create(p, False).close()
