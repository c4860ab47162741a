"""The operators run on workers that have no copy of the package."""

import os
import subprocess
import sys

import sitelens

JOBS = """
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
from sitelens.llm import byte_bpe, periodic_runs, quality, toxicity, whitening

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()

def importable(batches):
    import importlib.util
    for batch in batches:
        assert importlib.util.find_spec("sitelens") is None
        yield batch

docs = spark.createDataFrame([(i, "some text " * 20) for i in range(20)], "doc_id long, text string")
docs.mapInArrow(importable, docs.schema).count()
labels = spark.createDataFrame([(i, i % 2, i % 3 == 0 and 1 or 0) for i in range(20)], "doc_id long, quality int, toxic int")
assert toxicity.judge_toxicity(docs, toxicity.train_chain(docs, labels)).count() == 20
assert quality.score_quality(docs, quality.train_quality(docs, labels)).count() == 20
ranks = {{bytes([i]): i for i in range(256)}} | {{b"so": 256, b"me": 257, b"some": 258}}
assert bytes(byte_bpe.encode_and_decode(docs, ranks).first().decoded) == b"some text " * 20
assert periodic_runs.collapse_runs(docs).first().collapsed == "some text"
vectors = spark.createDataFrame([([float(i), float(i * i)],) for i in range(9)], "embedding array<double>")
assert whitening.whiten(vectors, whitening.fit_whitening(vectors)).count() == 9
"""


def test_workers_without_the_package(tmp_path):
    root = os.path.dirname(os.path.dirname(sitelens.__file__))
    (tmp_path / "jobs.py").write_text(JOBS.format(root=root))
    clean = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "jobs.py"], cwd=tmp_path, env=clean, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-3000:]
