"""Remove long byte strings that occur more than once, by suffix arrays.

A string of LENGTH bytes is assigned to its anchor: the 32 bytes in it with the
smallest hash.  Equal strings have equal anchors, so each anchor can be looked
at on its own.  Neighbouring strings with one anchor form a segment.

An anchor that occurs once repeats nothing, and one whose segments are all
equal repeats as a whole.  Only for the others do the segments' distinct texts
travel; a suffix array over them gives the longest previous factor of each
place, the length that an earlier place repeats, and in reverse order the
longest one that a later place repeats.

A passage in many documents has anchors near its ends whose segments also hold
each document's own text, so that their number grows with the copies.  Strings
of an anchor with more than COMMON_COPIES segments are therefore counted one
by one, by hash, and no task needs all of them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import group_count, read_documents, text_group_count, written

LENGTH = 200
ANCHOR = 32  # bytes; a power of 2
BLOCK_BYTES = 8_000_000  # of texts that are handled together
BUCKET_SEGMENTS = 8192
COMMON_COPIES = 1024
BYTE_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)
LAST_PLACE = 2**63 - 1


def anchor_places(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor's place for each string of ``length`` bytes, and the hash at each place."""
    hashes, size, factor = BYTE_VALUES[np.frombuffer(data, np.uint8)], 1, np.uint64(0x9E3779B97F4A7C15)
    while size < ANCHOR:
        hashes = hashes[:-size] * factor + hashes[size:]
        size, factor = 2 * size, factor * factor
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    # hash and place in one number, so that the leftmost of equal ones is smallest
    bits = np.uint64(len(hashes).bit_length())
    order = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    width = length - ANCHOR + 1
    padded = np.full(-(-len(order) // width) * width, 2**64 - 1, np.uint64)
    padded[:len(order)] = order
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(data) - length + 1
    smallest = np.minimum(behind[:starts], ahead[width - 1:width - 1 + starts])
    return (smallest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), hashes


def segments(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, last start and anchor hash of each run of strings with one anchor."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    places, hashes = anchor_places(data, length)
    first = np.flatnonzero(np.diff(places, prepend=-1))
    return first, np.append(first[1:], len(places)) - 1, hashes[places[first]].view(np.int64)


def _found_in(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values are in an ascending array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _digests(data: bytes, first: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(data[a:b + length]) for a, b in zip(first.tolist(), last.tolist())],
                    np.uint64).view(np.int64)


def _strings(data: bytes, first: np.ndarray, last: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and 128-bit hash, as two numbers, of each string in some segments."""
    starts = np.concatenate([np.zeros(0, np.int64), *(np.arange(a, b + 1) for a, b in zip(first, last))])
    digests = b"".join(xxhash.xxh3_128_digest(data[a:a + length]) for a in starts.tolist())
    return starts, np.frombuffer(digests, "<i8").reshape(-1, 2)


def suffix_array(text: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of the suffixes from them, compared up to at least
    ``most`` values, and the length that each shares with the one before it."""
    # as many values as fit into one number give the first order
    _, dense = np.unique(text, return_inverse=True)
    bits = int(dense.max(initial=1) + 1).bit_length()
    size = 1 << ((62 // bits).bit_length() - 1)
    packed, values = np.zeros(len(text), np.int64), np.append(dense + 1, np.zeros(size, np.int64))
    for i in range(size):
        packed = (packed << bits) | values[i:len(text) + i]
    order, rank = np.argsort(packed), np.zeros(len(text), np.int64)
    # a suffix has the rank of the first in the order that it equals so far
    at, keys, ranks = np.arange(len(text)), packed[order], []
    while True:
        new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
        rank[order[at]] = at[np.flatnonzero(new)[np.cumsum(new) - 1]]
        ranks.append((size, rank.copy()))
        at = at[~(new & np.append(new[1:], True)[:len(new)])]  # the others have their final place
        if size >= most or not len(at):
            break
        places = order[at]
        follow = np.where(places + size < len(text), rank[np.minimum(places + size, len(text) - 1)] + 1, 0)
        keys = rank[places] * (len(text) + 1) + follow
        sorting = np.argsort(keys)
        order[at], keys = places[sorting], keys[sorting]
        size *= 2
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(left), np.int64)
    for size, rank in reversed(ranks):
        inside = np.maximum(left, right) + size <= len(text)
        equal = inside & (rank[np.minimum(left, len(text) - 1)] == rank[np.minimum(right, len(text) - 1)])
        left[equal] += size
        right[equal] += size
        shared[equal] += size
    for step in range(ranks[0][0] - 1):
        inside = np.maximum(left, right) < len(text)
        equal = inside & (values[np.minimum(left, len(text))] == values[np.minimum(right, len(text))])
        equal &= shared % ranks[0][0] == step
        left[equal] += 1
        right[equal] += 1
        shared[equal] += 1
    return order, np.append(0, shared)[:len(order)]


def longest_previous_factors(order: np.ndarray, shared: np.ndarray, least: int) -> np.ndarray:
    """For each place the length of the longest factor from it that also starts
    at a smaller place; lengths under ``least`` are given as 0.

    The smaller place that shares most is the nearest one before or after it in
    suffix order.
    """
    found = np.zeros(len(order), np.int64)
    # only neighbours that share enough can lead to each other
    near = shared >= least
    members = np.flatnonzero(near | np.append(near[1:], False))
    stack: list[list[int]] = []  # [place, length shared with the entry below it]
    for place, common in zip(order[members].tolist(), shared[members].tolist()):
        if common < least:
            stack = []
        while stack and stack[-1][0] > place:
            above, below = stack.pop()
            found[above] = max(below, common)
            common = min(common, below) if stack else 0
        if not stack:
            common = 0
        stack.append([place, common])
        found[place] = max(found[place], common)
    return found


def _hash_segments(length: int):
    def run(batches):
        for batch in batches:
            parts = []
            for doc, block, text in zip(*(batch[c].to_pylist() for c in ("id", "block", "text"))):
                first, last, anchors = segments(text, length)
                parts.append((np.full(len(first), block), anchors, _digests(text, first, last, length),
                              np.full(len(first), doc)))
            columns = [np.concatenate(p).astype(np.int64) for p in zip(*parts)] or [np.zeros(0, np.int64)] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "anchor", "segment", "id"])
    return run


def _compress(batches):
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        texts = pa.array([pack(t) for t in batch["text"].to_pylist()], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)


def _count_strings(found: list[tuple[int, np.ndarray, np.ndarray]], block: int, schema: pa.Schema) -> pa.Table:
    """One row for each distinct string of a block, with its copies and first place."""
    ids = np.concatenate([np.full(len(starts), doc) for doc, starts, _ in found])
    starts, keys = (np.concatenate([f[i] for f in found]) for i in (1, 2))
    order = np.lexsort((starts, ids, keys[:, 1], keys[:, 0]))
    ids, starts, keys = ids[order], starts[order], keys[order]
    new = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))[:len(keys)])
    columns = [keys[new, 0], keys[new, 1], np.full(len(new), block), ids[new], starts[new]]
    return pa.table([*map(pa.array, columns), pa.nulls(len(new), pa.binary()),
                     pa.array(np.diff(new, append=len(keys)))], schema=schema)


def _texts_of_segments(length: int):
    """The texts of segments whose anchors have different ones, and the counted
    strings of common anchors; for these, anchor and segment hold the string's hash."""
    schema = pa.schema([("anchor", pa.int64()), ("segment", pa.int64()), ("block", pa.int64()),
                        ("id", pa.int64()), ("start", pa.int64()), ("text", pa.binary()), ("copies", pa.int64())])

    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        is_common = answers["common"]
        mixed = np.sort(answers.filter(pc.invert(is_common))["anchor"].to_numpy())
        common = np.sort(answers.filter(is_common)["anchor"].to_numpy())
        rows, seen, strings = [], set(), []
        for doc, block, packed in zip(*(docs[c].to_pylist() for c in ("id", "block", "text"))):
            data = unpack(packed)
            first, last, anchors = segments(data, length)
            counted = _found_in(common, anchors)
            if counted.any():
                strings.append((doc, *_strings(data, first[counted], last[counted], length)))
            chosen = _found_in(mixed, anchors)
            first, last, anchors = first[chosen], last[chosen], anchors[chosen]
            keys = zip(anchors.tolist(), _digests(data, first, last, length).tolist())
            for (anchor, segment), a, b in zip(keys, first.tolist(), last.tolist()):
                text = None if (anchor, segment) in seen else data[a:b + length]
                rows.append((anchor, segment, block, doc, a, text, None))
                seen.add((anchor, segment))
        out = pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema) if rows \
            else schema.empty_table()
        return pa.concat_tables([out, _count_strings(strings, block, schema)]) if strings else out
    return run


def _match_segments(length: int):
    """For each distinct segment: bit arrays of its strings that occur elsewhere,
    and of those that occur before its first copy."""
    schema = pa.schema([("anchor", pa.int64()), ("segment", pa.int64()), ("copied", pa.binary()),
                        ("copied_before", pa.binary()), ("first_id", pa.int64()), ("first_start", pa.int64())])

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("first_id", "ascending"), ("first_start", "ascending")])
        texts = [np.frombuffer(t, np.uint8) for t in rows["text"].to_pylist()]
        # a value of its own ends each text, so that no match runs across
        joined = np.concatenate([x for i, t in enumerate(texts) for x in (t.astype(np.int64), [256 + i])])
        order, shared = suffix_array(joined, length)
        before = longest_previous_factors(order, shared, length) >= length
        last = len(joined) - 1
        after = longest_previous_factors(last - order, shared, length)[::-1] >= length
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        copied, copied_before = [], []
        for begin, text, copies in zip(begins, texts, rows["copies"].to_pylist()):
            part = slice(begin, begin + len(text) - length + 1)
            copied.append(np.packbits((before | after)[part] | (copies > 1)).tobytes())
            copied_before.append(np.packbits(before[part]).tobytes())
        return pa.table([rows["anchor"], rows["segment"], pa.array(copied, pa.binary()),
                         pa.array(copied_before, pa.binary()), rows["first_id"], rows["first_start"]], schema=schema)
    return run


class BlockAnswers:
    """What the whole corpus says about the anchors and segments of one block.

    A row without segment is about an anchor: a common one, or one that repeats
    as a whole.  One with bit arrays is about a segment, and any other about a
    repeated string of a common anchor.
    """

    def __init__(self, answers: pa.Table, length: int, keep_first: bool):
        self.length, self.keep_first = length, keep_first
        alone, is_common = pc.is_null(answers["segment"]), pc.fill_null(answers["common"], False)
        whole = answers.filter(pc.and_(alone, pc.invert(is_common))).sort_by("anchor")
        self.whole, self.first_ids = whole["anchor"].to_numpy(), whole["first_id"].to_numpy()
        self.common = np.sort(answers.filter(is_common)["anchor"].to_numpy())
        strings = answers.filter(pc.and_(pc.invert(alone), pc.is_null(answers["copied"]))).sort_by("anchor")
        self.strings = np.column_stack([strings[c].to_numpy()
                                        for c in ("anchor", "segment", "first_id", "first_start")])
        matched = answers.filter(pc.is_valid(answers["copied"]))
        self.matched_anchors = np.unique(matched["anchor"].to_numpy())
        self.matched = {(r["anchor"], r["segment"]): r for r in matched.to_pylist()}
        self.seen: set[tuple[int, int]] = set()

    def repeated_starts(self, data: bytes, doc_id: int) -> np.ndarray:
        """For each place of a text whether a string to remove starts there."""
        first, last, anchors = segments(data, self.length)
        known = _found_in(self.whole, anchors)
        if self.keep_first and known.any():
            ids = self.first_ids[np.searchsorted(self.whole, anchors[known])]
            for at in np.flatnonzero(known)[ids == doc_id].tolist():
                copy = doc_id, int(anchors[at])
                known[at] = copy in self.seen
                self.seen.add(copy)
        change = np.zeros(max(1, len(data) - self.length + 2), np.int64)
        change[first[known]] += 1
        change[last[known] + 1] -= 1
        out = np.cumsum(change)[:-1] > 0
        counted = _found_in(self.common, anchors)
        if counted.any():
            starts, keys = _strings(data, first[counted], last[counted], self.length)
            out[starts] = self._repeated_strings(starts, keys, doc_id)
        rest = _found_in(self.matched_anchors, anchors)
        first, last, anchors = first[rest], last[rest], anchors[rest]
        for a, b, key in zip(first.tolist(), last.tolist(),
                             zip(anchors.tolist(), _digests(data, first, last, self.length).tolist())):
            answer = self.matched[key]
            if self.keep_first and (answer["first_id"], answer["first_start"]) != (doc_id, a):
                out[a:b + 1] = True
                continue
            bits = answer["copied_before" if self.keep_first else "copied"]
            out[a:b + 1] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a + 1)
        return out


    def _repeated_strings(self, starts: np.ndarray, keys: np.ndarray, doc_id: int) -> np.ndarray:
        """Which strings of common anchors to remove."""
        if not len(self.strings):
            return np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.strings[:, 0], keys[:, 0]), len(self.strings) - 1)
        gone = (self.strings[at, :2] == keys).all(axis=1)
        if self.keep_first:
            gone &= (self.strings[at, 2] != doc_id) | (self.strings[at, 3] != starts)
        return gone


def _remove(length: int, keep_first: bool):
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64()))),
                        ("n_removed", pa.int64()), ("kept_sha256", pa.string())])

    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        block, rows = BlockAnswers(answers, length, keep_first), []
        for doc, shown, packed in zip(*(docs[c].to_pylist() for c in ("id", "doc_id", "text"))):
            data = unpack(packed)
            starts = np.flatnonzero(block.repeated_starts(data, doc))
            new = np.diff(starts, prepend=-length - 1) > length
            ends = np.append(starts[:-1][new[1:]], starts[-1:]) + length
            spans = list(zip(starts[new].tolist(), ends.tolist()))
            kept, at = hashlib.sha256(), 0
            for a, b in spans:
                kept.update(data[at:a])
                at = b
            kept.update(data[at:])
            rows.append((shown, len(data), [list(s) for s in spans], sum(b - a for a, b in spans), kept.hexdigest()))
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema) if rows \
            else schema.empty_table()
    return run


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """Bytes of each text that strings of ``length`` bytes repeat, and a hash of the rest.

    Texts are UTF-8; a null one is empty; matches stay within a text, and the
    input decides, not what is left.  With ``keep_first`` the first copy of a
    string, by doc_id and place, stays; otherwise all copies go.  Returns
    doc_id, n_bytes, spans (removed [start, end) pairs), n_removed and
    kept_sha256 for each row, repeated ones and those without id included; an
    empty table gives an empty table.
    """
    blocks = text_group_count(docs, BLOCK_BYTES)
    texts = docs.select(
        "doc_id", F.coalesce("doc_id", F.lit(LAST_PLACE)).alias("id"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    packed = texts.mapInArrow(_compress, texts.schema)
    found = written(texts.mapInArrow(
        _hash_segments(length), "block long, anchor long, segment long, id long"), "segment-hashes")
    anchors = (found.groupBy("anchor")
               .agg(F.count(F.lit(1)).alias("copies"), F.min("segment").alias("low"), F.max("segment").alias("high"),
                    F.min("id").alias("first_id"))
               .filter("copies > 1").withColumn("mixed", F.col("low") != F.col("high"))
               .select("anchor", "mixed", (F.col("mixed") & (F.col("copies") > COMMON_COPIES)).alias("common"),
                       "first_id"))
    answers = written(found.select("block", "anchor").distinct().join(anchors, "anchor"), "anchors")

    pieces = written(packed.groupBy("block").cogroup(answers.filter("mixed").groupBy("block")).applyInArrow(
        _texts_of_segments(length),
        "anchor long, segment long, block long, id long, start long, text binary, copies long"), "segments")
    first = F.min(F.struct("id", "start")).alias("first")
    places = F.col("first.id").alias("first_id"), F.col("first.start").alias("first_start")
    strings = pieces.filter("copies is not null")
    repeated = (strings.groupBy("anchor", "segment").agg(F.sum("copies").alias("copies"), first)
                .filter("copies > 1").select("anchor", "segment", *places))
    counted = strings.select("block", "anchor", "segment").join(repeated, ["anchor", "segment"])

    texts = pieces.filter("copies is null")
    distinct = texts.groupBy("anchor", "segment").agg(
        F.max("text").alias("text"), F.count(F.lit(1)).alias("copies"), first).select(
        "anchor", "segment", "text", "copies", *places)
    buckets = group_count(texts, BUCKET_SEGMENTS)
    matches = (distinct.groupBy(F.pmod("anchor", F.lit(buckets)).alias("bucket"))
               .applyInArrow(_match_segments(length), "anchor long, segment long, copied binary, "
                             "copied_before binary, first_id long, first_start long"))
    matched = texts.select("block", "anchor", "segment").distinct().join(matches, ["anchor", "segment"])
    every = (answers.filter("common or not mixed").drop("mixed").unionByName(matched, allowMissingColumns=True)
             .unionByName(counted, allowMissingColumns=True))
    return packed.groupBy("block").cogroup(every.groupBy("block")).applyInArrow(
        _remove(length, keep_first),
        "doc_id long, n_bytes long, spans array<array<long>>, n_removed long, kept_sha256 string")


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without byte strings that occur more than once."""
    kept = remove_repeated_strings(read_documents(spark, data_dir), keep_first=False)
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                       "kept_sha256")
