"""Score the quality of documents with learned vectors of words and of pieces of words.

A word and its runs of three characters each have a vector.  A document is the
mean of the vectors of all its words, and a softmax over it gives the
probability of good quality.  Vectors are picked by hash, so unseen words are
judged by their pieces.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.sources.tables import read_table

from .common import Memo, read_documents

#: Most labelled documents that training takes, chosen by a hash of their ids.
TRAINING_ROWS = 8_000
BUCKETS = 2**18
WIDTH = 8  # numbers in a vector
PASSES = 8
BATCH = 32
RATE = 0.5
LIMIT = 0.3
REPEATED = 0  # the only feature of a word that equals the one before it


def pieces(word: str) -> list[str]:
    """The word, and each three characters in a row of it, its ends being characters too."""
    ended = f"<{word}>"
    return [ended, *(ended[i:i + 3] for i in range(len(word)))]


def feature(piece: str) -> int:
    return 1 + zlib.crc32(piece.encode()) % (BUCKETS - 1)


def new_words(text: str) -> tuple[list[str], int]:
    """The words of a text that differ from the one before, and the number of the others."""
    words = text.split()
    new = words[:1] + [word for before, word in zip(words, words[1:]) if word != before]
    return new, len(words) - len(new)


def document_features(text: str) -> tuple[list[int], list[float]]:
    """Features of all words of a text, and the share of each among them."""
    words, repeated = new_words(text)
    counts = Counter({REPEATED: repeated})
    for word, times in Counter(words).items():
        for piece in pieces(word):
            counts[feature(piece)] += times
    total = counts.total() or 1
    return list(counts), [n / total for n in counts.values()]


def fit(seen: np.ndarray, shares: np.ndarray, ends: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, float]:
    """Learn vectors and softmax by stochastic gradient descent.

    Row i has the features up to ``ends[i]``.  Returns what each feature adds to
    the log-odds of good quality, and the log-odds of a text without words.
    """
    rng = np.random.default_rng(0)
    used, seen = np.unique(seen, return_inverse=True)
    vectors = rng.uniform(-1, 1, (len(used), WIDTH)) / WIDTH
    steps = np.full((len(used), WIDTH), 1e-8)
    output, bias = np.zeros((WIDTH, 2)), np.log([(good == 0).sum() + 0.5, (good == 1).sum() + 0.5])
    output_steps = np.full((WIDTH, 2), 1e-8)
    begins = np.concatenate([[0], ends[:-1]])
    truth = np.eye(2)[good]
    for turn in range(PASSES):
        order = rng.permutation(len(ends))
        for rows in (order[i:i + BATCH] for i in range(0, len(order), BATCH)):
            sizes = ends[rows] - begins[rows]
            row = np.repeat(np.arange(len(rows)), sizes)
            at = np.arange(sizes.sum()) + np.repeat(begins[rows] - np.cumsum(sizes) + sizes, sizes)
            touched, place = np.unique(seen[at], return_inverse=True)
            weight = np.zeros((len(rows), len(touched)))
            weight[row, place] = shares[at]
            mean = weight @ vectors[touched]
            odds = mean @ output + bias
            chance = np.exp(odds - odds.max(axis=1, keepdims=True))
            error = chance / chance.sum(axis=1, keepdims=True) - truth[rows]
            change, output_change = weight.T @ (error @ output.T), mean.T @ error
            steps[touched] += change**2
            output_steps += output_change**2
            rate = RATE * (1 - turn / PASSES)
            vectors[touched] -= rate * change / np.sqrt(steps[touched])
            output -= rate * output_change / np.sqrt(output_steps)
    added = np.zeros(BUCKETS)
    added[used] = vectors @ (output[:, 1] - output[:, 0])
    return added, float(bias[1] - bias[0])


def train_quality(docs: DataFrame, labels: DataFrame,
                  training_rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Fit on at most ``training_rows`` documents with a quality of 0 or 1 in ``labels``."""
    chosen = (labels.filter("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))

    def run(batches):
        for batch in batches:
            rows = [document_features(text or "") for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                 pa.array([r[1] for r in rows], pa.list_(pa.float32())), batch["quality"]],
                ["seen", "shares", "quality"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("text", F.col("quality").cast("long").alias("quality"))
            .mapInArrow(run, "seen array<int>, shares array<float>, quality long").toArrow().combine_chunks())
    seen, shares = rows["seen"].combine_chunks(), rows["shares"].combine_chunks()
    return fit(seen.flatten().to_numpy(), shares.flatten().to_numpy(),
               np.cumsum(seen.value_lengths().to_numpy(), dtype=np.int64), rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``docs`` with ``score``, the probability that a whole text is of good quality.

    A null or empty text scores the share of good documents in training.
    Repeated rows and null ids stay; a column named score is replaced.
    """
    docs = docs.drop("score")
    added, bias = model
    shared = docs.sparkSession.sparkContext.broadcast(added)
    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())])

    def run(batches):
        added = shared.value
        known = Memo(lambda piece: float(added[feature(piece)]))
        values = Memo(lambda word: sum(map(known.__getitem__, pieces(word))))
        for batch in batches:
            odds = np.full(batch.num_rows, bias)
            for i, text in enumerate(batch["text"]):
                words, repeated = new_words(text.as_py() or "")
                total = repeated + len(words) + sum(map(len, words))  # a word has a feature more than characters
                if total:
                    odds[i] += (repeated * added[REPEATED] + sum(map(values.__getitem__, words))) / total
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-odds)))], schema.names)

    return docs.mapInArrow(run, schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's score, and whether it passes.

    Labels of a fifth of the ids are held out from training, to measure the scores by.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))

    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = train_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LIMIT).cast("int").alias("predicted"))
