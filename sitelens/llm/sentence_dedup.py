"""Remove sentences that repeat an earlier run of sentences.

From each sentence on, and back from each one, the shortest run of at least
SPAN sentences and MIN_WORDS words is hashed, so that runs cover any repeated
passage of that size to both its ends.  Runs found more than once in the whole
corpus are answered to the blocks of documents that hold them, and every
sentence that a later copy of a run covers is removed.
"""

from __future__ import annotations

import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import free_name, read_documents, text_group_count, word_splitter

SPAN = 2
MIN_WORDS = 12  # shorter runs repeat by chance
BLOCK_BYTES = 16_000_000  # of texts that are handled together
NO_ID = 2**63 - 1  # a null id counts as one document after all others
#: Parts that make up the whole text; each ends with a sentence or a line.
SENTENCES = re.compile(r"[^.!?。！？\n]+[.!?。！？\s]*|[.!?。！？\s]+")


def runs(sizes: list[int]) -> list[tuple[int, int]]:
    """First sentence and end of each run, given the words of each sentence.

    Parts without words don't count as sentences.  A text of fewer than SPAN
    sentences is one run.
    """
    words = [0, *accumulate(sizes)]
    sentences = [0, *accumulate(map(bool, sizes))]
    if sentences[-1] < SPAN:
        return [(0, len(sizes))] if words[-1] >= MIN_WORDS else []
    found, start = set(), 0
    for end in range(1, len(sizes) + 1):
        while words[end] - words[start] >= MIN_WORDS and sentences[end] - sentences[start] >= SPAN:
            found.add((start, end))  # the shortest from this start
            start += 1
        if start:
            found.add((start - 1, end))  # the shortest up to this end
    return sorted(found)


def spans(text: str) -> tuple[list[str], list[tuple[int, int, bytes]]]:
    """The sentences of a text, and first sentence, end and hash of every run."""
    sentences = SENTENCES.findall(text)
    split = word_splitter(text)
    words = [split(s.lower()) for s in sentences]
    keys = [" ".join(w).encode() for w in words]
    return sentences, [(a, b, xxhash.xxh3_128_digest(b"\n".join(keys[a:b]))) for a, b in runs([len(w) for w in words])]


def _hash_spans(batches):
    for batch in batches:
        found = [[h for _, _, h in spans(t or "")[1]] for t in batch["text"].to_pylist()]
        times = [len(f) for f in found]
        keys = np.frombuffer(b"".join(h for f in found for h in f), "<i8").reshape(-1, 2)
        yield pa.RecordBatch.from_pydict({
            "hi": keys[:, 0], "lo": keys[:, 1], "id": np.repeat(batch["id"].to_numpy(), times),
            "block": np.repeat(batch["block"].to_numpy(), times)})


def uncovered(text: str, doc_id: int, first_ids: dict[bytes, int]) -> tuple[str, int, int]:
    """What stays of a text, and its numbers of sentences and removed ones."""
    sentences, hashes = spans(text)
    covered, seen = [False] * len(sentences), set()
    for start, end, run in hashes:
        if run in first_ids and (first_ids[run] != doc_id or run in seen):
            covered[start:end] = [True] * (end - start)
        seen.add(run)
    kept = "".join(s for s, c in zip(sentences, covered) if not c)
    return kept, len(sentences), sum(covered)


def _remove(columns: list[str], id_name: str):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        keys = np.column_stack([answers["hi"].to_numpy(), answers["lo"].to_numpy()])
        packed = np.ascontiguousarray(keys, "<i8").tobytes()
        first = {packed[16 * i:16 * i + 16]: f for i, f in enumerate(answers["first_id"].to_pylist())}
        texts = docs["text"].to_pylist()
        rows = [uncovered(t or "", i, first) for i, t in zip(docs[id_name].to_pylist(), texts)]
        return pa.table({c: docs[c] for c in columns} | {
            "text": pa.array([None if t is None else r[0] for t, r in zip(texts, rows)], pa.string()),
            "n_sentences": pa.array([r[1] for r in rows], pa.int64()),
            "n_removed": pa.array([r[2] for r in rows], pa.int64())})
    return run


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """``docs`` without sentences covered by a repeat of an earlier run.

    The first copy of a run, by doc_id and place, stays.  Runs are compared
    without regard to case and white space; where a script has no spaces, two
    letters count as a word.  Adds n_sentences and n_removed,
    replacing columns of these names.  A null text stays null; rows of the same
    id are versions of one document and don't remove each other's sentences;
    rows without id come last.  An empty table gives an empty table.
    """
    blocks = text_group_count(docs, BLOCK_BYTES)
    docs = docs.drop("n_sentences", "n_removed")
    block, row_id = free_name(docs, "block"), free_name(docs, "row_id")
    placed = (docs.withColumn(row_id, F.coalesce("doc_id", F.lit(NO_ID)))
              .withColumn(block, F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))))
    found = placed.select(F.col(row_id).alias("id"), F.col(block).alias("block"), "text").mapInArrow(
        _hash_spans, "hi long, lo long, id long, block long")
    repeated = (found.groupBy("hi", "lo").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                .filter("copies > 1").drop("copies"))
    answers = found.select("block", "hi", "lo").distinct().join(repeated, ["hi", "lo"])
    others = [c for c in docs.columns if c != "text"]
    schema = T.StructType([docs.schema[c] for c in others] + [
        T.StructField("text", T.StringType()), T.StructField("n_sentences", T.LongType()),
        T.StructField("n_removed", T.LongType())])
    return (placed.groupBy(block).cogroup(answers.groupBy("block"))
            .applyInArrow(_remove(others, row_id), schema)
            .select(*docs.columns, "n_sentences", "n_removed"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated runs of sentences, and how many went."""
    return remove_repeated_spans(read_documents(spark, data_dir).select("doc_id", "text"))
