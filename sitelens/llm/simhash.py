"""Near-duplicate documents by SimHash and a binary trie self-join.

Every fingerprint is a path in a binary trie.  Pairs of trie nodes are walked
down together, adding up the bits in which their paths differ, and a pair is
left as soon as it has more than the allowed differences.  Two fingerprints
within d bits differ in at most d/2 bits of one half, so the trie is walked
once from either end with that smaller budget for the first half.

The top of the trie is a Spark join: fingerprints are packed into nodes of
bounded size, and each task walks one pair of nodes.  A task returns a
spanning forest of its links instead of all pairs.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import free_name, read_documents, text_hashes, written
from .components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
NODE_FINGERPRINTS = 8192
DIRECT_PAIRS = 64  # node pairs with at most so many pairs of fingerprints are compared directly


def simhash(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash: a bit is set if it is in over half the shingles' hashes.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased.  A text with fewer words than a shingle is one shingle; a text
    without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    spans = list(zip(starts.tolist(), ends[last:].tolist()))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(spans), 50_000):
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], 42) for a, b in spans[at:at + 50_000]])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big", signed=True)


def with_simhash(docs: DataFrame, shingle_words: int, name: str) -> DataFrame:
    """``docs`` with a column of SimHash values instead of its text."""
    others = [c for c in docs.columns if c != "text"]

    def run(batches):
        for batch in batches:
            values = [simhash((t or "").encode(), shingle_words) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), pa.array(values, pa.int64())],
                                             [*others, name])

    return docs.mapInArrow(run, T.StructType(
        [*(docs.schema[c] for c in others), T.StructField(name, T.LongType())]))


def _below(values: np.ndarray, low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
    """Where, in each range of sorted values with equal bits above ``bit``, that bit becomes 1."""
    top = np.uint64(1) << np.uint64(bit)
    first = values[np.minimum(low, len(values) - 1)] & ~(top | (top - np.uint64(1)))
    return np.clip(np.searchsorted(values, first | top), low, high)


def trie_links(a: np.ndarray, b: np.ndarray, top_bits: int, half_budget: int, budget: int):
    """Index pairs (into the sorted a and b) that differ in at most ``budget``
    bits, at most ``half_budget`` of them in the upper half.

    The values of either side agree in their ``top_bits`` upper bits.
    """
    found_a, found_b = [], []
    # one row a pair of trie nodes: its range in a, its range in b, differing bits so far
    start = int(a[0] ^ b[0]) >> (64 - top_bits) if top_bits else 0
    pairs = np.array([[0, len(a), 0, len(b), start.bit_count()]], np.int64)
    for bit in range(63 - top_bits, -2, -1):
        sizes = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2])
        direct = (sizes <= DIRECT_PAIRS) | (bit < 0)
        now, pairs = pairs[direct], pairs[~direct]
        count = sizes[direct]
        ends = np.cumsum(count)
        for low in range(0, len(now), 50_000):
            part, size = now[low:low + 50_000], count[low:low + 50_000]
            if not len(part):
                continue
            own = np.repeat(np.arange(len(part)), size)
            nth = np.arange(len(own)) - np.repeat(np.cumsum(size) - size, size)
            width = (part[:, 3] - part[:, 2])[own]
            i, j = part[own, 0] + nth // width, part[own, 2] + nth % width
            differ = a[i] ^ b[j]
            near = (np.bitwise_count(differ) <= budget) & (
                np.bitwise_count(differ >> np.uint64(32)) <= half_budget)
            found_a.append(i[near])
            found_b.append(j[near])
        if not len(pairs):
            break
        a_mid = _below(a, pairs[:, 0], pairs[:, 1], bit)
        b_mid = _below(b, pairs[:, 2], pairs[:, 3], bit)
        a_ends = ((pairs[:, 0], a_mid), (a_mid, pairs[:, 1]))
        b_ends = ((pairs[:, 2], b_mid), (b_mid, pairs[:, 3]))
        pairs = np.concatenate([
            np.column_stack([*a_ends[x], *b_ends[y], pairs[:, 4] + (x != y)])
            for x in (0, 1) for y in (0, 1)])
        allowed = half_budget if bit >= 32 else budget
        pairs = pairs[(pairs[:, 0] < pairs[:, 1]) & (pairs[:, 2] < pairs[:, 3])
                      & (pairs[:, 4] <= allowed)]
    return np.concatenate(found_a or [[]]).astype(int), np.concatenate(found_b or [[]]).astype(int)


def spanning_forest(u: np.ndarray, v: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """One link from each linked node to the first node of its component."""
    label = np.arange(nodes)
    while len(u):
        low, high = np.minimum(label[u], label[v]), np.maximum(label[u], label[v])
        np.minimum.at(label, high, low)
        while not np.array_equal(label, label[label]):
            label = label[label]
        open_links = label[u] != label[v]
        u, v = u[open_links], v[open_links]
    moved = np.flatnonzero(label != np.arange(nodes))
    return moved, label[moved]


def _walk(top_bits: int, half_budget: int, budget: int, turned: bool):
    def turn(x):
        return (x << np.uint64(32)) | (x >> np.uint64(32)) if turned else x

    def run(batches):
        for batch in batches:
            found = []
            for left, right in zip(batch["left"].to_pylist(), batch["right"].to_pylist()):
                a, b = (np.frombuffer(x, np.uint64) for x in (left, right))
                i, j = trie_links(a, b, top_bits, half_budget, budget)
                both = np.concatenate([a, b])
                # a node paired with itself holds each value twice: join the two
                values, at = np.unique(both, return_inverse=True)
                u, v = spanning_forest(at[i], at[len(a) + j], len(values))
                found.append(np.column_stack([turn(values[u]), turn(values[v])]))
            links = np.concatenate(found).view(np.int64) if found else np.zeros((0, 2), np.int64)
            yield pa.RecordBatch.from_pydict({"a": links[:, 0], "b": links[:, 1]})
    return run


def _pack_nodes(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    packed = np.sort(rows["value"].to_numpy().view(np.uint64)).tobytes()
    return pa.table({"prefix": [key[0].as_py()], "part": [key[1].as_py()],
                     "packed": pa.array([packed], pa.binary())})


def _masks(bits: int, most: int) -> list[int]:
    """All numbers of so many bits with at most ``most`` of them set."""
    return [sum(1 << i for i in chosen) for n in range(most + 1)
            for chosen in itertools.combinations(range(bits), n)]


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS,
               node_size: int = NODE_FINGERPRINTS) -> DataFrame:
    """Links (a, b) that connect distinct 64-bit ``fingerprint`` values exactly
    as all pairs within ``max_bits`` differing bits would."""
    spark = fingerprints.sparkSession
    top_bits = max(0, min(24, (fingerprints.count() // node_size).bit_length()))
    links = None
    for turned in (False, True):
        # if not at most half the bits differ in one half, fewer than half do in the other
        half_budget = max_bits // 2 if not turned else (max_bits - 1) // 2
        if half_budget < 0:
            continue
        value = F.col("fingerprint")
        if turned:
            value = F.shiftleft(value, 32).bitwiseOR(F.shiftrightunsigned(value, 32))
        prefix = F.shiftrightunsigned(value, 64 - top_bits) if top_bits else F.lit(0).cast("long")
        placed = fingerprints.select(value.alias("value"), prefix.alias("prefix"))
        # a crowded prefix is cut into several nodes
        parts = placed.groupBy("prefix").agg(F.ceil(F.count(F.lit(1)) / (2 * node_size)).alias("parts"))
        nodes = written(
            placed.join(parts, "prefix")
            .withColumn("part", F.pmod(F.xxhash64("value"), F.col("parts")))
            .groupBy("prefix", "part").applyInArrow(_pack_nodes, "prefix long, part long, packed binary"),
            "trie-nodes")
        names = nodes.select("prefix", "part")
        near = (names.toDF("left_prefix", "left_part")
                .withColumn("mask", F.explode(F.lit(_masks(top_bits, half_budget))))
                .withColumn("prefix", F.col("left_prefix").bitwiseXOR(F.col("mask")))
                .join(names, "prefix")
                .filter("struct(left_prefix, left_part) <= struct(prefix, part)"))
        pairs = (near.join(nodes.toDF("left_prefix", "left_part", "left"), ["left_prefix", "left_part"])
                 .join(nodes.withColumnRenamed("packed", "right"), ["prefix", "part"])
                 .select("left", "right"))
        some = pairs.repartition(4 * spark.sparkContext.defaultParallelism).mapInArrow(
            _walk(top_bits, half_budget, max_bits, turned), "a long, b long")
        links = some if links is None else links.unionAll(some)
    return links


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without text, with ``fingerprint`` and ``component``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; component is the same number for all that links connect.  Null and
    empty texts have fingerprint 0 and are linked like any others.  Columns of
    these two names are replaced, repeated rows stay, an empty table gives an
    empty table.
    """
    prints = written(with_simhash(docs.drop("fingerprint", "component"), shingle_words, "fingerprint"),
                     "simhash")
    nodes = connected_components(near_links(prints.select("fingerprint").distinct(), max_bits))
    return (prints.join(nodes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .select(*prints.columns, F.coalesce("component", "fingerprint").alias("component")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id.

    A document is its doc_id and text, so repeated rows give one row; rows
    without id come after all others of their group.
    """
    one, two = text_hashes(F.col("text"))
    row = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", one.alias("one"), two.alias("two"))
    groups = near_duplicate_groups(docs.select(row.alias("row"), "text"), shingle_words, max_bits)
    kept = groups.groupBy("component").agg(F.min("row").alias("kept_row")).select("kept_row")
    name = free_name(docs, "row")
    return (docs.withColumn(name, row).join(kept, F.col(name) == F.col("kept_row"), "left_semi")
            .dropDuplicates([name]).drop(name))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash and the smallest doc_id of its near-duplicate group."""
    groups = written(near_duplicate_groups(read_documents(spark, data_dir).select("doc_id", "text")),
                     "near-duplicates")
    first = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return groups.join(first, "component").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
