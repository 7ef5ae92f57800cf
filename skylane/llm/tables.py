"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from skylane.session import new_work_folder


def saved(df: DataFrame, label: str) -> DataFrame:
    """The same rows, written once as a table below the shared checkpoint folder and read
    from there: later steps neither repeat the work before it nor need the executors that
    did it. The files stay until that folder is cleaned, because results read them."""
    folder = new_work_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def saved_in_buckets(df: DataFrame, label: str, *keys: str) -> DataFrame:
    """As :func:`saved`, dealt by the keys into as many buckets as a join has partitions: joins on
    these keys take the rows from where they lie and only move the other side."""
    spark, name = df.sparkSession, f"{label}_{uuid.uuid4().hex}"
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(n, *keys).write.bucketBy(n, *keys).option("path", new_work_folder(spark, label)).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the name alone: the files stay, and the table found above reads them
    return table
