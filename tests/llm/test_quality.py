import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitelens.llm import quality

SCHEMA = "doc_id long, text string, score string"


def test_held_out_documents(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{d}/labels.parquet").select("doc_id", "quality")
    rows = quality.quality_scores(spark, d).filter("held_out").join(labels, "doc_id").collect()
    good = [r.predicted for r in rows if r.quality == 1]
    bad = [r.predicted for r in rows if r.quality == 0]
    assert len(bad) > 90 and sum(good) > 0.99 * len(good) and sum(bad) < 0.05 * len(bad)


def test_score_is_the_softmax_over_the_mean_vector(spark):
    """Scoring by remembered words equals adding up the document's features."""
    added = np.random.default_rng(1).standard_normal(quality.BUCKETS)
    texts = ["the the the cat", "a", "Ünï　çöde " * 9, "x" * 5000 + " y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in quality.score_quality(docs, (added, 0.5)).collect()}
    for i, text in enumerate(texts):
        seen, shares = quality.document_features(text)
        assert got[i] == pytest.approx(1 / (1 + np.exp(-0.5 - added[seen] @ shares)))


def test_odd_rows_and_labels(spark):
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (9, 1), (3, None)], "doc_id long, quality int")
    rows = [(1, "fine words", "x"), (1, "fine words", "x"), (None, "", None), (2, "bad!! words!!", ""), (3, None, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    for known in (labels, labels.limit(0), labels.filter(F.col("doc_id") == 1)):
        got = quality.score_quality(docs, quality.train_quality(docs, known))
        assert got.columns == ["doc_id", "text", "score"] and got.count() == 5
        assert got.filter("score between 0 and 1").count() == 5
    assert quality.score_quality(docs.limit(0), (np.zeros(quality.BUCKETS), 0.0)).collect() == []
