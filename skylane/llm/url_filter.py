"""Verdicts on URLs: a fixed list of hosts and paths first, mined token rules for the rest.

The list labels the pages: what it blocks is blocked, everything else is not. Frequent
combinations of URL tokens are mined from all pages (FP-growth), and those that almost only
occur in blocked URLs become rules that also judge URLs the list says nothing about.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, functions as F

BLOCKED = "= blocked"
#: Host label and path word tokens; numbers name single pages and are left out.
TOKENS = r"""
    array_distinct(concat(
        transform(filter(split(host, '[.]'), x -> x <> ''), x -> concat('host ', x)),
        transform(filter(split(path, '[^\\p{L}\\p{N}]+'), x -> x RLIKE '\\p{L}'), x -> concat('path ', x))))"""


def parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null and where there is no ``://``."""
    found = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(found[0], string.ascii_uppercase, string.ascii_lowercase), found[1]


def listed(rules: dict[str, str]) -> Column:
    """The longest of the rules (``host/path``) that fits the columns host and path, or null.
    A rule fits its host and all hosts below it, for paths that start with its own."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        host, slash, path = rule.partition("/")
        below = (F.col("host") == host) | F.endswith("host", F.lit("." + host))
        fits.append(F.when(below & F.startswith("path", F.lit(slash + path)), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def mine(pages: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Rules from ``tokens`` and ``blocked`` of pages: ``tokens`` that together mean blocked,
    ``confidence``, ``support``, and ``key``, the rarest of the tokens.

    min_support bounds how many combinations there are, whatever the number of pages."""
    baskets = pages.select(F.when(F.col("blocked"), F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0] == BLOCKED).select(
        F.col("antecedent").alias("tokens"), "confidence", "support")
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    return (rules.select("*", F.explode("tokens").alias("token")).join(single, "token").groupBy("tokens", "confidence", "support")
            .agg(F.min_by("token", F.struct("freq", "token")).alias("key")))


def judge(pages: DataFrame, rules: dict[str, str], min_support: float = 0.005, min_confidence: float = 0.9) -> DataFrame:
    """page_id, ``host``, ``path``, ``rule`` (of the list, or null) and ``verdict``, block or
    allow, for every page. An empty URL has no tokens and is allowed, null included.

    Mined rules are found through an index from their rarest token, once per different URL."""
    host, path = parts(pages["url"])
    split = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", listed(rules))
    says = F.coalesce(*(F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()), F.lit(None))
    named = split.withColumn("listed", says)
    tokens = F.expr(TOKENS).alias("tokens")
    mined = mine(named.select(tokens, F.coalesce(F.col("listed") == "block", F.lit(False)).alias("blocked")),
                 min_support, min_confidence)
    unlisted = named.where("rule IS NULL").select("host", "path").distinct().select("host", "path", tokens)
    hit = (unlisted.select("*", F.explode("tokens").alias("key"))
           .join(mined.select("key", F.col("tokens").alias("needed")), "key")
           .where(F.size(F.array_except("needed", "tokens")) == 0)
           .select("host", "path", F.lit("block").alias("mined")).distinct())
    return named.join(hit, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("listed", "mined", F.lit("allow")).alias("verdict"))
