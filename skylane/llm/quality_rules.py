"""Quality rules over documents, kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger holds the measurements and
one bit per failed rule, so a policy is a set of bits: changing it, comparing two
versions or asking what each rule costs never reads the texts again.

Everything here is a built-in expression over one row; no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: What separates words.
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Failure conditions over the measurements, in bit order. Append only: a bit keeps its meaning.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 15 * n_words)",
}

#: Rules that reject a document, by policy version.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "word_length"),
    "strict": tuple(RULES),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def policy_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(name) for name in rules)


def fails(policy: str, failures: Column | str = "failures") -> Column:
    """Whether a document with these failure bits is rejected by the policy."""
    failures = F.col(failures) if isinstance(failures, str) else failures
    return failures.bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) != 0


def _ledger(docs: DataFrame) -> DataFrame:
    """The whole input row as ``row``, with its measurements and failure bits as ``ledger``."""
    spaced = F.col("body")
    for blank in BLANKS[1:]:
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    split = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"),
                        F.coalesce(docs["text"], F.lit("")).alias("body")).select(
        "row", "body", F.array_remove(F.split(spaced, " "), "").alias("words"),
        F.filter(F.split("body", "\n"), lambda x: F.trim(x, F.lit(BLANKS)) != "").alias("lines"))
    hashed = split.select("*", F.expr("""
        transform(slice(words, 1, greatest(size(words) - 2, 0)),
            (w, i) -> xxhash64(w, words[i + 1], words[i + 2]))""").alias("windows"))
    # Only texts that repeat a window need its places: sorted by hash, equal ones are neighbours.
    sorted_ = hashed.select("*", F.expr("""
        CASE WHEN size(array_distinct(windows)) < size(windows)
        THEN sort_array(transform(windows, (h, i) -> struct(h AS hash, i AS at))) END""").alias("by_hash"))
    repeats = F.expr("""
        coalesce(aggregate(
            sort_array(transform(filter(by_hash, (w, i) ->
                w.hash = get(by_hash, i - 1).hash OR w.hash = get(by_hash, i + 1).hash), w -> w.at)),
            struct(0L AS n, -3 AS last),
            (done, at) -> struct(done.n + least(3, at - done.last) AS n, at AS last)).n, 0L)""")
    plain = F.col("body")
    for symbol in SYMBOLS:
        plain = F.replace(plain, F.lit(symbol), F.lit(""))
    measures = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("body") - F.length(plain)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeats.alias("n_repeat_words"))
    # Unpacked by a generator, so that a later filter does not measure a second time.
    measured = sorted_.select("row", F.inline(F.array(measures)))
    bits = " + ".join(f"IF({test}, {1 << i}L, 0L)" for i, test in enumerate(RULES.values()))
    return measured.select("row", F.struct(*MEASURES, F.expr(bits).alias("failures")).alias("ledger"))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements and ``failures`` (bit i set: rule i of RULES failed).

    One row per input row, repeated rows included; a null or empty text has no words
    and no lines. Other input columns are ignored, whatever their names."""
    return _ledger(docs.select("doc_id", "text")).select(F.col("row.doc_id").alias("doc_id"), "ledger.*")


def keep_good(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that the policy does not reject, with their own columns only."""
    return _ledger(docs).where(~fails(policy, F.col("ledger.failures"))).select("row.*")


def ablations(ledger: DataFrame) -> DataFrame:
    """What each rule does in each policy: policy, rule, ``n_failed`` documents that fail
    the rule, ``n_only`` of them that no other rule of the policy rejects (they would come
    back without it), and ``n_rejected`` by the whole policy.

    The ledger is first counted by failure bits: at most one row per set of bits moves."""
    by_bits = ledger.groupBy("failures").agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*(
        F.struct(F.lit(policy).alias("policy"), F.lit(rule).alias("rule"),
                 F.lit(policy_mask((rule,))).alias("bit"), F.lit(policy_mask(chosen)).alias("mask"))
        for policy, chosen in POLICIES.items() for rule in chosen)))
    hit = F.col("failures").bitwiseAND(F.col("r.mask"))
    total = lambda test: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0)).alias
    return by_bits.select("failures", "n", rules.alias("r")).groupBy("r.policy", "r.rule").agg(
        total(F.col("failures").bitwiseAND(F.col("r.bit")) != 0)("n_failed"),
        total(hit == F.col("r.bit"))("n_only"),
        total(hit != 0)("n_rejected"))
