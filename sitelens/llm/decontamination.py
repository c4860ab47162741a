"""Find documents that contain benchmark items, also slightly changed ones.

Two strings within e edits share all but q*e of their q-grams, and the shared
ones lie on diagonals at most e apart.  So documents count the q-grams they
share with each item in overlapping diagonal bands; only bands that reach the
bound are aligned, within the band, to find the true number of edits.

Items too short for that filter are found by exact match of whole words.

Items are taken in blocks of bounded size; every block is compared with all
documents in one pass without a shuffle.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.sources.tables import read_table

from .common import UNSPACED, read_documents, written

Q = 8  # bytes of a q-gram, which then is one 64-bit number
MAX_EDITS = 0.1  # of the item's length
MIN_ITEM_BYTES = 24  # shorter items would match by chance if edits were allowed
BLOCK_BYTES = 2_000_000  # of items that are searched at once
PIECE_MATCHES = 1_000_000  # shared q-grams that are counted at once
FILTER_BITS = 22
SLICE_BYTES = 4_000_000  # of documents that are compared at once
MATCHES = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("edits", T.LongType())]))


def normalized(text: str | None) -> bytes:
    """UTF-8, A-Z lower-cased, runs of ASCII white space as one space."""
    return b" ".join((text or "").encode().replace(b"\0", b" ").lower().split())


def qgrams(data: bytes) -> np.ndarray:
    """The Q bytes from each place on as one number."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    own = np.frombuffer(data, np.uint8)
    codes = np.zeros(len(own) - Q + 1, np.uint64)
    for i in range(Q):
        codes |= own[i:len(codes) + i].astype(np.uint64) << np.uint64(8 * i)
    return codes


def _filter_slot(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


class ItemIndex:
    """Q-grams of a block of items, with their places, and the short items."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.items = items
        lengths = np.array([len(t) for _, t in items], np.int64)
        self.budget = (lengths * MAX_EDITS).astype(np.int64)
        self.budget = np.minimum(self.budget, (lengths - Q) // Q)
        self.bound = lengths + 1 - Q - Q * self.budget
        # an item may begin before the data, and the band before the first one counts too
        self.shift = 2 * int(lengths.max(initial=0))
        codes = [qgrams(t) if len(t) >= MIN_ITEM_BYTES else qgrams(b"") for _, t in items]
        sizes = [len(c) for c in codes]
        every = np.concatenate(codes)
        order = np.argsort(every, kind="stable")
        self.codes = every[order]
        self.item = np.repeat(np.arange(len(items)), sizes)[order]
        self.offset = np.concatenate([np.arange(n) for n in sizes])[order]
        self.filter = np.zeros(2**FILTER_BITS, bool)
        self.filter[_filter_slot(every)] = True
        short: dict[str, list[int]] = {}
        for i, (_, text) in enumerate(items):
            if len(text) < MIN_ITEM_BYTES:
                short.setdefault(text.decode(), []).append(i)
        self.short = ahocorasick.Automaton()
        for text, places in short.items():
            self.short.add_word(text, (len(text), places))
        if short:
            self.short.make_automaton()

    def short_items(self, data: bytes) -> set[int]:
        """Short items that stand in ``data``, not as a part of a longer word."""
        found: set[int] = set()
        if len(self.short):
            text = data.decode()
            for end, (size, places) in self.short.iter(text):
                if not (joined(text, end + 1 - size) or joined(text, end + 1)):
                    found.update(places)
        return found

    def candidates(self, data: bytes) -> np.ndarray:
        """Rows (item, first diagonal, last diagonal) of bands that reach the bound."""
        codes = qgrams(data)
        at = np.flatnonzero(self.filter[_filter_slot(codes)])
        low = np.searchsorted(self.codes, codes[at], "left")
        ends = np.cumsum(np.searchsorted(self.codes, codes[at], "right") - low)
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        # repeated bytes share very many q-grams, so these are counted in pieces
        for start in range(0, int(ends[-1]) if len(ends) else 0, PIECE_MATCHES):
            match = np.arange(start, min(start + PIECE_MATCHES, int(ends[-1])))
            place = np.searchsorted(ends, match, "right")
            entry = low[place] + match - np.append(0, ends)[place]
            item = self.item[entry]
            bands = (at[place] - self.offset[entry] + self.shift) // (2 * self.budget[item] + 1)
            # half-overlapping: each pair of neighbouring strips is a band
            keys, counts = _added(keys, counts, np.concatenate([item * 2**40 + bands, item * 2**40 + bands - 1]))
        item, band = keys >> 40, keys & (2**40 - 1)
        good = counts >= self.bound[item]
        item, band = item[good], band[good]
        half = 2 * self.budget[item] + 1
        return np.column_stack([item, band * half - self.shift, (band + 2) * half - 1 - self.shift])


def _added(keys: np.ndarray, counts: np.ndarray, more: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and their counts, with ``more`` keys counted too."""
    new, times = np.unique(more, return_counts=True)
    if not len(keys):
        return new, times
    both, place = np.unique(np.concatenate([keys, new]), return_inverse=True)
    return both, np.bincount(place, np.concatenate([counts, times])).astype(np.int64)


def joined(text: str, at: int) -> bool:
    """Whether a word goes on across place ``at``; scripts without spaces have no such places."""
    return 0 < at < len(text) and all(c.isalnum() and not UNSPACED.match(c) for c in text[at - 1:at + 1])


def banded_edits(item: bytes, text: bytes, first: int, last: int, limit: int) -> int:
    """Fewest edits that turn ``item`` into a part of ``text`` along diagonals
    first to last; ``limit`` + 1 if there are more than ``limit``."""
    begin, end = max(0, first), min(len(text), last + len(item) + 1)
    if item in text[begin:end]:
        return 0
    if len(item) - len(text) > limit:
        return limit + 1
    first, last = first - limit, last + limit
    width = last - first + 1
    own = np.frombuffer(item, np.uint8)
    padded = np.zeros(len(own) + width, np.int16) - 1  # -1 equals no byte
    low, high = max(0, first), min(len(text), first + len(padded))
    padded[low - first:high - first] = np.frombuffer(text[low:high], np.uint8)
    ramp = np.arange(width)
    row = np.zeros(width, np.int64)
    for i, byte in enumerate(own):
        change = row + (padded[i:i + width] != byte)
        skip = np.append(row[1:], limit + 1) + 1
        row = np.minimum(change, skip)
        row = np.minimum.accumulate(row - ramp) + ramp
        if row.min() > limit:
            return limit + 1
    return int(min(row.min(), limit + 1))


def find_items(index: ItemIndex, texts: list[bytes]) -> list[dict[int, int]]:
    """For each text the items in it (places in the index), with their edits."""
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    data = b"\0".join(texts)
    found: list[dict[int, int]] = [dict.fromkeys(index.short_items(t), 0) for t in texts]
    for item, first, last in index.candidates(data).tolist():
        own, limit = index.items[item][1], int(index.budget[item])
        # a band may touch two texts
        low = int(np.searchsorted(starts, max(0, first), "right")) - 1
        high = int(np.searchsorted(starts, max(0, last), "right")) - 1
        for at in range(low, min(high, len(texts) - 1) + 1):
            if found[at].get(item) == 0:
                continue
            begin = int(starts[at])
            edits = banded_edits(own, texts[at], first - begin, last - begin, limit)
            if edits <= limit:
                found[at][item] = min(edits, found[at].get(item, edits))
    return found


def _slices(texts: list[bytes]):
    low = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE_BYTES:
            yield texts[low:i + 1]
            low, size = i + 1, 0
    yield texts[low:]


def _item_blocks(benchmark: DataFrame, block_bytes: int):
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        text = normalized(row["text"])
        if not text:
            continue
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((row["item_id"], text))
        size += len(text)
    if block:
        yield block


def with_benchmark_items(docs: DataFrame, benchmark: DataFrame,
                         block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``benchmark_items``: the items that each text contains.

    An item counts if a part of the text is within MAX_EDITS of it, comparing
    texts by ``normalized``; one under MIN_ITEM_BYTES counts if the text has it
    unchanged and as whole words.  Each entry has item_id and the fewest edits.
    A null or empty text or item matches nothing.  A column of this name is replaced, all
    rows stay, an empty docs or benchmark table finds nothing.
    """
    name = "benchmark_items"
    docs = docs.drop(name).withColumn(name, F.array().cast(MATCHES))

    def search(shared):
        def run(batches):
            index = ItemIndex(shared.value)
            for batch in batches:
                texts = [normalized(t) for t in batch["text"].to_pylist()]
                found = [f for part in _slices(texts) if part for f in find_items(index, part)]
                entries = [old + [{"item_id": index.items[i][0], "edits": e} for i, e in sorted(new.items())]
                           for old, new in zip(batch[name].to_pylist(), found)]
                columns = [c for c in batch.schema.names if c != name]
                kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int64())]))
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(entries, kind)],
                                                 [*columns, name])
        return run

    for number, block in enumerate(_item_blocks(benchmark, block_bytes)):
        if number:  # so that a task never runs the searches of several blocks together
            docs = written(docs, "benchmark-items")
        docs = docs.mapInArrow(search(docs.sparkSession.sparkContext.broadcast(block)), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each document and benchmark item in it, with the edits between them."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    found = with_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.inline("benchmark_items"))
