"""Find toxic documents with a chain of linear classifiers.

The classifiers judge one category after the other, and each also sees the
probabilities of the categories before it.  In training these probabilities
come from models that did not see the row, so that later models learn how far
earlier ones can be trusted on new texts.
"""

from __future__ import annotations

import re
import zlib
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.sources.tables import read_table

from .common import in_parts, read_documents

# The categories in order, as conditions on the labels table.
CATEGORIES = {"low_quality": "quality = 0", "toxic": "toxic = 1"}
#: Most labelled documents that training takes, chosen by a hash of their ids.
TRAINING_ROWS = 12_000
FOLDS = 3
FEATURE_BITS = 20
PREFIX = 4  # word beginnings are features too: they catch inflected and compound forms
STEPS = 200
RARE = 3  # features in fewer training rows are left out
LIMIT = 0.3

TERMS = re.compile(r"[^\W\d_]+|[^\w\s]{2,}")  # words, and runs of signs


def features(text: str) -> list[int]:
    """Hashed terms and word beginnings of a text, each once."""
    terms = set(TERMS.findall(text.lower()))
    terms |= {f"^{t[:PREFIX]}" for t in terms}
    mask = 2**FEATURE_BITS - 1
    return [zlib.crc32(t.encode()) & mask for t in terms]


def _row_sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return sums[ends] - sums[np.concatenate([[0], ends[:-1]])]


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


@dataclass
class LinearModel:
    """Logistic regression over feature presence and earlier probabilities."""

    weights: np.ndarray
    before: np.ndarray
    bias: float

    def predict(self, seen: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Probability of each row; row i has the features up to ``ends[i]`` of ``seen``."""
        return _chance(_row_sums(self.weights[seen], ends) + before @ self.before + self.bias)


def fit(seen: np.ndarray, ends: np.ndarray, before: np.ndarray, truth: np.ndarray) -> LinearModel:
    """Fit by gradient descent with momentum.

    Features are scaled by how much more often they occur in one class, which
    lets telling ones rise within few steps.
    """
    size, rows = 2**FEATURE_BITS, len(ends)
    yes = truth.sum()
    if yes in (0, rows):  # never or always seen: the smoothed share is all there is to learn
        return LinearModel(np.zeros(size), np.zeros(before.shape[1]), float(np.log((yes + 0.5) / (rows - yes + 0.5))))
    row = np.repeat(np.arange(rows), np.diff(ends, prepend=0))
    all_rows, with_yes = np.bincount(seen, minlength=size), np.bincount(seen, truth[row], size)
    scale = np.log((with_yes + 1) / (yes + 2)) - np.log((all_rows - with_yes + 1) / (rows - yes + 2))
    scale[(all_rows < RARE) | (abs(scale) < 0.7)] = 0
    telling = scale[seen] != 0
    seen, row = seen[telling], row[telling]
    ends = np.cumsum(np.bincount(row, minlength=rows))
    scale /= np.sqrt((scale[seen] ** 2).sum() / rows) or 1.0
    used, seen = np.unique(seen, return_inverse=True)
    values = scale[used][seen]
    weights, weight_step = np.zeros(len(used)), np.zeros(len(used))
    rest, rest_step = np.zeros(before.shape[1] + 1), np.zeros(before.shape[1] + 1)
    dense = np.column_stack([before, np.ones(rows)])
    for _ in range(STEPS):
        error = _chance(_row_sums(weights[seen] * values, ends) + dense @ rest) - truth
        weight_step = 0.9 * weight_step - 3.0 * (np.bincount(seen, error[row] * values, len(used)) / rows + 1e-5 * weights)
        rest_step = 0.9 * rest_step - 0.5 * (dense.T @ error) / rows
        weights, rest = weights + weight_step, rest + rest_step
    scale[used] *= weights
    return LinearModel(scale, rest[:-1], float(rest[-1]))


def fit_chain(seen: np.ndarray, ends: np.ndarray, fold: np.ndarray, truths: list[np.ndarray]) -> list[LinearModel]:
    """One model a category; later ones get out-of-fold probabilities of earlier ones."""
    begins = np.concatenate([[0], ends[:-1]])

    def part(chosen):
        rows = np.flatnonzero(chosen)
        at = [seen[begins[r]:ends[r]] for r in rows]
        return np.concatenate(at or [seen[:0]]), np.cumsum([len(a) for a in at], dtype=np.int64)

    models, before = [], np.zeros((len(ends), 0))
    for truth in truths:
        models.append(fit(seen, ends, before, truth))
        if truth is not truths[-1]:
            unseen = np.zeros(len(ends))
            for k in range(FOLDS):
                rest = fit(*part(fold != k), before[fold != k], truth[fold != k])
                unseen[fold == k] = rest.predict(*part(fold == k), before[fold == k])
            before = np.column_stack([before, unseen])
    return models


def _pack(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    seen, ends = array("i"), []
    for text in texts:
        seen.extend(features(text.as_py() or ""))
        ends.append(len(seen))
    return np.asarray(seen), np.array(ends, np.int64)


def train_chain(docs: DataFrame, labels: DataFrame, categories: dict[str, str] = CATEGORIES,
                training_rows: int = TRAINING_ROWS) -> list[LinearModel]:
    """Fit the chain on at most ``training_rows`` labelled documents."""
    known = [F.coalesce(F.expr(c), F.lit(False)).cast("double").alias(n) for n, c in categories.items()]
    chosen = (labels.filter("doc_id is not null").select("doc_id", *known)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))

    def run(batches):
        for batch in batches:
            rows = [features(t or "") for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.list_(pa.int32())), *(batch[c] for c in ("fold", *categories))],
                ["seen", "fold", *categories])

    fold = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(FOLDS)).alias("fold")
    examples = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                .select("text", fold, *categories)
                .mapInArrow(run, "seen array<int>, fold long, " + ", ".join(f"{c} double" for c in categories))
                .toArrow())
    seen = examples["seen"].combine_chunks()
    ends = np.cumsum(seen.value_lengths().to_numpy(), dtype=np.int64)
    return fit_chain(seen.flatten().to_numpy().astype(np.int64), ends, examples["fold"].to_numpy(),
                     [examples[c].to_numpy() for c in categories])


def judge_toxicity(docs: DataFrame, chain: list[LinearModel],
                   categories: dict[str, str] = CATEGORIES) -> DataFrame:
    """``docs`` with p_<category> for each category of the chain and ``toxic``.

    toxic is true if the last category's probability is over LIMIT.  A null or
    empty text is judged as a text without words.  Columns of these names are
    replaced; repeated rows and null ids stay; an empty table stays empty.
    """
    added = [f"p_{c}" for c in categories]
    docs = docs.drop(*added, "toxic")
    # Plain arrays are sent: workers may have no copy of this module.
    shared = docs.sparkSession.sparkContext.broadcast([(m.weights, m.before, m.bias) for m in chain])

    def run(batches):
        models = [LinearModel(*parts) for parts in shared.value]
        for batch in in_parts(batches):
            seen, ends = _pack(batch["text"])
            before = np.zeros((batch.num_rows, 0))
            for model in models:
                before = np.column_stack([before, model.predict(seen, ends, before)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(p) for p in before.T), pa.array(before[:, -1] > LIMIT)],
                [*batch.schema.names, *added, "toxic"])

    return docs.mapInArrow(run, T.StructType(
        [*docs.schema.fields, *(T.StructField(n, T.DoubleType()) for n in added),
         T.StructField("toxic", T.BooleanType())]))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the chain's probabilities and its verdict."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    chain = train_chain(docs, read_table(spark, data_dir, "labels"))
    return judge_toxicity(docs, chain).drop("text")
