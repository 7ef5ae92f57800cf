"""The operators over whole tables of a folder, with the parameters of production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from skylane.llm import decontamination, license_scan, line_dedup, packing, personal_data, quality_rules, repeated_text, simhash, token_files, url_filter
from skylane.llm.tables import saved
from skylane.llm.tokens import vocabulary
from skylane.session import new_work_folder
from skylane.sources.tables import read_table


#: Hosts and paths that are decided by hand.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judge_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is blocked, by the list or by mined token rules."""
    return url_filter.judge(read_table(spark, sf_dir, "pages"), URL_RULES)


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's measurements, failure bits and verdict under the current policy."""
    ledger = quality_rules.rule_ledger(read_table(spark, sf_dir, "documents"))
    return ledger.withColumn("base_failed", quality_rules.fails("base")).withColumn(
        "kept", ~quality_rules.fails("v1"))


def delete_repeated_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier place already has."""
    return line_dedup.delete_repeated_runs(read_table(spark, sf_dir, "documents"))


def group_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    found = simhash.near_copies(read_table(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def find_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and of which."""
    found = decontamination.find_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"), "spans")


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document in training sequences of 2048 tokens."""
    pieces = packing.pack(read_table(spark, sf_dir, "documents"), vocabulary("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where personal data stands in each document: counts and a digest of the exact matches,
    and all spans, also those that the trained tagger adds."""
    found = personal_data.find(read_table(spark, sf_dir, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, personal_data.KINDS), F.sha2(written(exact).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def write_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as the token files have it that were written from the whole table."""
    folder = new_work_folder(spark, "tokens")
    token_files.write(read_table(spark, sf_dir, "documents"), folder, vocabulary("byte_bpe_50k.json"), end_id=0)
    found = token_files.read(spark, folder).select(
        "file", "doc_id", "before", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return token_files.with_starts(saved(found, "tokens-read")).select("doc_id", "start", "n_tokens", "ids_crc32")


def remove_repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document lies in strings of 200 bytes that also start elsewhere, and a
    digest of the rest."""
    found = repeated_text.remove_repeats(read_table(spark, sf_dir, "documents"), 200)
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def find_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licenses that each document names or quotes: places and labels of the exact phrases,
    all labels, and as ``score`` the largest share of a license notice or phrase found in it."""
    found = license_scan.scan(read_table(spark, sf_dir, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])
    starts = F.transform(exact, lambda s: s["start"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(exact).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))
