import os

from pyspark.sql import functions as F

from sitelens.llm import toxicity

SCHEMA = "doc_id long, text string, toxic string, p_toxic int"


def test_held_out_documents(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{d}/documents.parquet").filter("lang = 'en'")
    labels = spark.read.parquet(f"{d}/labels.parquet")
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(4)) == 0
    chain = toxicity.train_chain(docs, labels.filter(~held_out))
    judged = toxicity.judge_toxicity(docs.select("doc_id", "text").join(labels.filter(held_out), "doc_id")
                                     .withColumnRenamed("toxic", "truth"), chain)
    counts = {(r.truth, r.toxic): r["count"] for r in judged.groupBy("truth", "toxic").count().collect()}
    assert counts[1, True] > 0.8 * (counts[1, True] + counts.get((1, False), 0))
    assert counts.get((0, True), 0) < 0.01 * counts[0, False]


def test_odd_rows_and_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = [(1, None, "x", 1), (1, None, "x", 1), (None, "", None, None), (2, "word " * 50000, "y", 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    chain = toxicity.train_chain(docs, labels)
    got = toxicity.judge_toxicity(docs, chain)
    assert got.columns == ["doc_id", "text", "p_low_quality", "p_toxic", "toxic"]
    assert got.count() == 4
    assert toxicity.judge_toxicity(docs.limit(0), chain).collect() == []
