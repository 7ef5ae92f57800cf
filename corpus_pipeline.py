"""Makes a training corpus of raw documents: judges them, removes repeated lines, near copies
and benchmark passages, and packs what is left into training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from skylane.llm import decontamination, line_dedup, packing, quality_rules, simhash
from skylane.llm.tables import saved
from skylane.llm.tokens import vocabulary
from skylane.sources.tables import read_table


#: As the quality rules ask for.
FEWEST_WORDS = 50


def _counted(docs: DataFrame) -> DataFrame:
    """The documents with n_chars as their text now is."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def judge_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return quality_rules.keep_good(docs)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Runs of lines that an earlier document has go. So do documents that this leaves with fewer
    words than a good document needs: they are what a copy had of its own. All others stay."""
    left = line_dedup.delete_repeated_runs(docs)
    whole = (F.col("n_deleted_lines") == 0) | (F.regexp_count("text", F.lit(r"\S+")) >= FEWEST_WORDS)
    return _counted(left.where(whole).select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return simhash.keep_one(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of benchmark items are cut out of the texts."""
    return _counted(decontamination.remove_passages(docs, read_table(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, in training sequences."""
    return packing.pack(docs, vocabulary("word_bpe_49k.json"), end_id=1, names_as_text=True)


STAGES = [
    ("judge_quality", judge_quality),
    ("delete_repeated_lines", delete_repeated_lines),
    ("drop_near_copies", drop_near_copies),
    ("remove_benchmark_passages", remove_benchmark_passages),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written down before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
