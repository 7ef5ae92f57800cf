from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_effect_and_keep_the_columns(spark, scratch):
    text = lambda k, n=80: " ".join(f"w{k}x{i}" for i in range(n))
    leaked = text("leak", 30)
    rows = [(0, text(0)), (1, text(0)), (2, "short"), (3, text(3) + " " + leaked), (4, None)]
    docs = spark.createDataFrame([(k, t, "en", "s", len(t or "")) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.schema.names == docs.schema.names and [f.dataType for f in kept.schema] == [f.dataType for f in docs.schema]
        kept.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
    assert [(r["doc_id"], r["text"].strip(), r["n_chars"]) for r in docs.orderBy("doc_id").collect()] == [(0, text(0), len(text(0))), (3, text(3), len(text(3)) + 1)]
    packed = corpus_pipeline.run(spark, scratch)
    assert sorted(r["doc_id"] for r in packed.groupBy("doc_id").agg(F.count("start")).collect()) == [0, 3]


def test_a_near_copy_leaves_no_scrap(spark):
    lines = [f"line {i} of a text that two documents share but for one line" for i in range(20)]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join([*lines[:9], "a line of its own", *lines[10:]]))], "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    kept = corpus_pipeline.delete_repeated_lines(spark, docs, "")
    assert [r["doc_id"] for r in kept.collect()] == [1]
    assert corpus_pipeline.delete_repeated_lines(spark, docs.limit(0), "").count() == 0
