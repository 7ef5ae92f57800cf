"""Raw CSV exports: the fixed 13-column schema, bound by position.

Two entry points. ``read_raw_csv`` is Spark's own CSV reader over export files.
``parse_raw_lines`` types a table of physical lines (file, line number, text),
which keeps each row's source position; ``read_text_lines`` builds that table
from files, numbering lines without moving a file through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylane import storage
from skylane.functions.csvtext import FIELD_COUNT, field_texts, raw_columns, raw_fields, strip_line_end
from skylane.operators.joins import BROADCAST_LIMIT_BYTES
from skylane.schemas import RAW, RAW_CSV_HEADER

RAW_CSV_SCHEMA = T.StructType(
    [T.StructField(h, f.dataType) for h, f in zip(RAW_CSV_HEADER, RAW.fields)])

#: More than a row of the per-block table takes, with a long path.
BLOCK_ROW_BYTES = 512


def read_raw_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Headed CSV export files with the declared schema and no inference.

    Permissive: a cell that does not parse is null and the row is kept; a
    trailing comma is harmless. Columns come out lower-case, as Raw names them."""
    df = (spark.read.schema(RAW_CSV_SCHEMA)
          .option("header", True)
          .option("mode", "PERMISSIVE")
          .option("dateFormat", "yyyy-MM-dd")
          .option("enforceSchema", True)
          .csv(paths))
    return df.select([F.col(h).alias(f.name) for h, f in zip(RAW_CSV_HEADER, RAW.fields)])


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Physical lines of text files as ``(file_name, line_no, line)``.

    Line numbers count from 1 within each file. Spark splits big files into
    blocks read by different tasks; a line's number is its position inside its
    block plus the line count of the file's earlier blocks. Only the per-block
    counts (one row per block) are aggregated and joined back, so no file is
    ever gathered into one task."""
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )
    blocks = lines.groupBy("file_name", "block_start").agg(
        F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("block_lines"))
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn(
        "lines_before", F.coalesce(F.sum("block_lines").over(earlier), F.lit(0)))
    blocks = blocks.select("file_name", "block_start", "first_pos", "lines_before")
    if _block_table_bytes(spark, paths) <= BROADCAST_LIMIT_BYTES:
        blocks = F.broadcast(blocks)
    return (lines.join(blocks, ["file_name", "block_start"])
            .select("file_name",
                    (F.col("lines_before") + F.col("pos") - F.col("first_pos") + 1)
                    .cast(T.LongType()).alias("line_no"),
                    "line"))


def _block_table_bytes(spark: SparkSession, paths: str | list[str]) -> int:
    """Upper bound of the per-block table's size, from the files' total size and number: at most
    one row per split of each file (its path plus three numbers)."""
    split = max(1, spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes())
    sizes = [storage.size(spark, found) for path in ([paths] if isinstance(paths, str) else paths)
             for found in storage.glob(spark, path)]
    return sum(length // split + 2 * files for length, files in sizes) * BLOCK_ROW_BYTES


def is_record_line(line_no: Column, line: Column) -> Column:
    """Every line but the header (line 1) and empty lines holds a record."""
    return (line_no > 1) & (strip_line_end(line) != "")


def parse_raw_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Type a table of CSV export lines into Raw rows, keeping ``file_name`` and
    ``line_no``. Line 1 of each file and empty lines give no row; every other
    line gives one row, malformed cells null."""
    # Split once, unquote each field once, then type the fields into one record
    # that ``inline`` unpacks. The optimizer cannot move a later filter on the
    # typed columns (such as the completeness check) below a generator, so each
    # line is parsed exactly once, in one generated-code stage.
    record = F.struct(*raw_columns([F.col(f"_f{i}") for i in range(FIELD_COUNT)]))
    return (lines.where(is_record_line(F.col("line_no"), F.col(line_col)))
            .select("file_name", "line_no", raw_fields(F.col(line_col)).alias("_fields"))
            .select("file_name", "line_no", *field_texts(F.col("_fields")))
            .select("file_name", "line_no", F.inline(F.array(record))))
