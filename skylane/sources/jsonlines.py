"""JSON-lines files of flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylane.functions.messages import is_single, parse_single_array, parse_single_object, value_of
from skylane.schemas import FLIGHT


def read_json_lines(spark: SparkSession, paths: str | list[str],
                    schema: T.StructType = FLIGHT) -> DataFrame:
    """JSON-lines files read with a declared schema, no inference.

    Fields bind by exact name; missing fields are null and extra ones ignored.
    A line holding a JSON array gives one row per element, a blank line none,
    and any other line that is not exactly one JSON object a row of nulls."""
    line = F.col("value")
    array = F.when(F.ltrim(line).startswith("["), line)
    parsed = (spark.read.text(paths).where(F.trim(line, F.lit(" \t\r")) != "")
              .select(parse_single_object(line, schema).alias("_one"), parse_single_array(array, schema).alias("_many")))
    one = F.when(is_single(F.col("_one")), value_of(F.col("_one")))
    many = F.when(is_single(F.col("_many"), of_array=True), value_of(F.col("_many")))
    return (parsed.select(F.explode(F.coalesce(many, F.array(one))).alias("_row"))
            .select(*[F.col("_row")[f.name].alias(f.name) for f in schema.fields]))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write a folder of JSON-lines files, one object per row, null fields
    left out. Fails when the folder already exists, leaving it unchanged."""
    df.write.mode("errorifexists").option("ignoreNullFields", True).json(path)


def write_and_reread(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Write ``df`` as JSON lines to a new folder and read it back with ``schema``."""
    write_json_lines(df, path)
    return read_json_lines(df.sparkSession, path, schema)
