"""Fingerprint documents with sketches that can be subtracted from each other.

A document is the set of digests of its short runs of words.  Its fingerprint
is an invertible Bloom lookup table: every digest is added into three cells.
Subtracting two tables removes what the documents share; peeling off cells
that hold a single digest then recovers those that differ.  If too many differ
for the table, both are made anew with more cells.
"""

from __future__ import annotations

import base64
import hashlib
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.window import Window

from .common import UNSPACED, read_documents, written

CELLS = 24  # of a fingerprint; a multiple of 3
GROWTH = 4
SLICE_BYTES = 8_000_000  # texts that are compared together
#: Paragraphs are cut at the ends of sentences and after every eighth word.
PIECES = re.compile(rb"(?:\S{0,63}[^\s.!?]\s+){0,7}\S{1,64}")


def digests(text: str) -> np.ndarray:
    """Distinct 64-bit hashes of a text's pieces.

    In scripts without spaces two letters count as a word.
    """
    if UNSPACED.search(text):
        text = re.sub("[。！？]", ". ", UNSPACED.sub(r"\g<0> ", text))
    found = {xxhash.xxh3_64_intdigest(p) for p in PIECES.findall(text.encode())}
    return np.fromiter(found, np.uint64, len(found))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


class Tables:
    """One table a row: per cell a count, the keys' XOR and their checks' XOR."""

    def __init__(self, rows: int, cells: int):
        self.cells = cells
        self.count = np.zeros(rows * cells, np.int32)
        self.keys = np.zeros(rows * cells, np.uint64)
        self.checks = np.zeros(rows * cells, np.uint64)

    def places(self, row: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The three cells of each key, each from its own third of the table."""
        third, mixed = self.cells // 3, _mix(keys)
        picks = [(mixed >> np.uint64(21 * i)) % np.uint64(2**21) % np.uint64(third) + np.uint64(third * i)
                 for i in range(3)]
        return (row * self.cells + np.stack(picks).astype(np.int64)).ravel()

    def add(self, row: np.ndarray, keys: np.ndarray, sign) -> None:
        at, keys3 = self.places(row, keys), np.tile(keys, 3)
        np.add.at(self.count, at, np.tile(np.broadcast_to(sign, keys.shape), 3).astype(np.int32))
        np.bitwise_xor.at(self.keys, at, keys3)
        np.bitwise_xor.at(self.checks, at, _mix(~keys3))

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """Per row: the number of keys recovered, and whether these are all."""
        rows = len(self.count) // self.cells
        recovered = np.zeros(rows, np.int64)
        while True:
            at = np.flatnonzero((abs(self.count) == 1) & (self.checks == _mix(~self.keys)))
            if not len(at):
                break
            # a key may stand alone in several of its cells
            order = np.lexsort((self.keys[at], at // self.cells))
            at = at[order]
            row, keys = at // self.cells, self.keys[at]
            new = np.append(True, (row[1:] != row[:-1]) | (keys[1:] != keys[:-1]))
            row, keys, sign = row[new], keys[new], self.count[at[new]]
            recovered += np.bincount(row, minlength=rows)
            self.add(row, keys, -sign)
        left = (self.count != 0) | (self.keys != 0)
        return recovered, ~left.reshape(rows, self.cells).any(axis=1)


def _filled(sets: list[np.ndarray], cells: int, tables: Tables | None = None, sign: int = 1) -> Tables:
    tables = tables or Tables(len(sets), cells)
    if sets:
        tables.add(np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets), sign)
    return tables


def fingerprints(sets: list[np.ndarray]) -> list[str]:
    """The smallest table of each set, as text."""
    t = _filled(sets, CELLS)
    packed = np.zeros((len(sets), CELLS), np.dtype([("n", "<i4"), ("key", "<u8")]))
    packed["n"], packed["key"] = t.count.reshape(packed.shape), t.keys.reshape(packed.shape)
    return [base64.b64encode(row.tobytes()).decode() for row in packed]


def likeness(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Shared digests over all digests of each pair, from their subtracted tables."""
    sizes = np.array([len(a) + len(b) for a, b in zip(left, right)], np.float64)
    differ, todo, cells = np.zeros(len(left)), np.arange(len(left)), CELLS
    while len(todo):
        tables = _filled([left[i] for i in todo], cells)
        recovered, whole = _filled([right[i] for i in todo], cells, tables, -1).peel()
        differ[todo[whole]] = recovered[whole]
        todo, cells = todo[~whole], cells * GROWTH
    return np.where(sizes > 0, (sizes - differ) / np.maximum(1, sizes + differ), 1.0)


def edited_text(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of ``following``'s start."""
    size = len(text) // 4
    return text[:len(text) - size] + following[:size]


ROWS = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                  ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                  ("near_edited", pa.float64()), ("near_next", pa.float64())])
ENDS = pa.schema([*ROWS, ("part", pa.int64()), ("edge", pa.string()), ("text", pa.string())])


def _compare(ids: list, texts: list[str], following: list[str]) -> dict[str, list]:
    """Result columns for texts that are each followed by another."""
    edited = [edited_text(a, b) for a, b in zip(texts, following)]
    own, after, changed = ([digests(t) for t in group] for group in (texts, following, edited))
    return {"doc_id": ids, "n_chars": [len(t) for t in texts],
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": fingerprints(own), "edited_fingerprint": fingerprints(changed),
            "near_edited": likeness(own, changed), "near_next": likeness(own, after)}


def _follow(batches):
    """Compare each text with the next of its partition.  The first and last
    rows also come out with their texts, to be joined across partitions."""
    held, part, first = [], None, None
    for batch in batches:
        part = batch["part"][0].as_py() if batch.num_rows else part
        size = 0
        for row in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            first = first or row
            held.append(row)
            size += len(row[1])
            if size > SLICE_BYTES:
                yield _rows(held, part)
                held, size = held[-1:], 0
        if len(held) > 1:
            yield _rows(held, part)
            held = held[-1:]
    if first:
        columns = {name: [None, None] for name in ENDS.names}
        columns |= {"part": [part] * 2, "doc_id": [first[0], held[-1][0]], "edge": ["first", "last"],
                    "text": [first[1], held[-1][1]]}
        yield pa.RecordBatch.from_pydict(columns, schema=ENDS)


def _rows(held: list[tuple], part: int) -> pa.RecordBatch:
    ids, texts = [r[0] for r in held], [r[1] for r in held]
    out = _compare(ids[:-1], texts[:-1], texts[1:])
    none = [None] * len(out["doc_id"])
    return pa.RecordBatch.from_pydict(out | {"part": [part] * len(none), "edge": none, "text": none}, schema=ENDS)


def _compare_edges(batches):
    for batch in batches:
        yield pa.RecordBatch.from_pydict(
            _compare(*(batch[c].to_pylist() for c in ("doc_id", "text", "next_text"))), schema=ROWS)


def fingerprint_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version of it, with likenesses.

    The edited text's last quarter is replaced by the start of the next text in
    the order of doc_id; the first follows the last.  near_edited and near_next
    are the shares of digests in common with the edited and the next text, 1 for
    two empty ones.  Null texts are empty, null ids come first, equal ids are
    ordered by text, an empty table gives an empty table.
    """
    text = F.coalesce("text", F.lit(""))
    ordered = (docs.select("doc_id", text.alias("text")).repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id().cast("long")))
    rows = written(ordered.mapInArrow(_follow, from_arrow_schema(ENDS)),
                   "fingerprints")
    # two rows a partition are left: a partition's last text and the next one's first
    edges = rows.filter("edge is not null").select("part", "edge", "doc_id", "text")
    start = edges.filter("edge = 'first'")
    order = Window.orderBy("part")
    pairs = (edges.filter("edge = 'last'").join(start.select("part", F.col("text").alias("first_text")), "part")
             .withColumn("next_text", F.lead("first_text").over(order))
             .withColumn("next_text", F.coalesce("next_text", F.first("first_text").over(order))))
    closed = pairs.select("doc_id", "text", "next_text").mapInArrow(_compare_edges, from_arrow_schema(ROWS))
    return rows.filter("edge is null").select(closed.columns).unionByName(closed)


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints and likenesses of all documents."""
    return fingerprint_versions(read_documents(spark, data_dir))
