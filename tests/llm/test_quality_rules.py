import re
from collections import Counter

from pyspark.sql import functions as F

from skylane.llm import quality_rules as rules
from tests.llm.rows import SCHEMA, make, odd_rows, random_texts


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    many = Counter(windows)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len({i + k for i, w in enumerate(windows) if many[w] > 1 for k in range(3)}))


def test_measurements_match_a_plain_count(spark):
    texts = random_texts(1, 60, 40, "a b c #x é* <p>".split(), " \n\t") + ["w " * 80, "one two three"]
    rows = make(texts) + odd_rows()
    got = rules.rule_ledger(spark.createDataFrame(rows, SCHEMA)).select("doc_id", *rules.MEASURES).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((r[0], *measured(r[1]))) for r in rows)


def test_policy_filters_and_keeps_the_columns(spark):
    good = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame(make([good, good + " ###" * 20, "short", "same words again " * 30]), SCHEMA)
    kept = rules.keep_good(docs)
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == make([good])
    assert rules.keep_good(docs.limit(0)).count() == 0


def test_ablations_count_what_a_rule_alone_rejects(spark):
    texts = ["short", "short #####", "same words again " * 30, " ".join(f"word{i}" for i in range(60))]
    ledger = rules.rule_ledger(spark.createDataFrame(make(texts), SCHEMA))
    found = {r["rule"]: tuple(r)[2:] for r in rules.ablations(ledger).where(F.col("policy") == "v1").collect()}
    assert found == {"few_words": (2, 1, 3), "symbols": (1, 0, 3), "repeated_words": (1, 1, 3), "word_length": (0, 0, 3)}
