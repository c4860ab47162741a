"""Put documents into shards of near equal size without parting equal texts.

Groups of equal texts are packed by size, largest first, each into the shard
with the least free space that still holds it.  The shard capacity is the
smallest for which the wanted number of shards suffices.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import free_name, group_count, read_documents, text_hashes

SHARDS = 24
ROW_BYTES = 8
#: Groups under 1/BUNDLES of a shard are packed in bundles, so that the items
#: to pack stay below 2 * SHARDS * BUNDLES however many groups there are.
BUNDLES = 256
#: A group larger than a fair share by more than this is parted.
SLACK = 0.02
SLOT_BLOCK_ROWS = 100_000


class FreeSpaceTree:
    """Balanced search tree (a treap) over (free space, bin)."""

    def __init__(self, seed: int = 0):
        self.root = None
        self.random = random.Random(seed).random

    def _split(self, node, key):
        """The nodes below ``key``, and those from it on."""
        if node is None:
            return None, None
        own, rank, left, right = node
        if own < key:
            low, high = self._split(right, key)
            return (own, rank, left, low), high
        low, high = self._split(left, key)
        return low, (own, rank, high, right)

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            return low[0], low[1], low[2], self._join(low[3], high)
        return high[0], high[1], self._join(low, high[2]), high[3]

    def add(self, free: int, bin_id: int) -> None:
        low, high = self._split(self.root, (free, bin_id))
        self.root = self._join(self._join(low, ((free, bin_id), self.random(), None, None)), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least free space of ``size`` or more."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            return None
        node = high
        while node[2] is not None:
            node = node[2]
        _, rest = self._split(high, (node[0][0], node[0][1] + 1))
        self.root = self._join(low, rest)
        return node[0]


def pack(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """Best-fit bin of each size, given in descending order, and the number of bins."""
    tree, bins, chosen = FreeSpaceTree(), 0, []
    for size in sizes:
        free, bin_id = tree.take_tightest(size) or (capacity, bins)
        bins += bin_id == bins
        tree.add(free - size, bin_id)
        chosen.append(bin_id)
    return chosen, bins


def pack_evenly(sizes: list[int], shards: int) -> list[int]:
    """Bins of ``sizes`` (descending) at the smallest capacity found for ``shards`` bins."""
    if not sizes:
        return []
    low = max(sizes[0], -(-sum(sizes) // shards))
    high, best = 2 * low, pack(sizes, 2 * low)[0]
    while high - low > max(1, low // 5000):
        middle = (low + high) // 2
        chosen, bins = pack(sizes, middle)
        if bins <= shards:
            high, best = middle, chosen
        else:
            low = middle
    return best


def shard_documents(docs: DataFrame, shards: int = SHARDS, row_bytes: int = ROW_BYTES) -> DataFrame:
    """``docs`` without text, with ``size``, ``text_crc32``, ``shard`` and ``slot``.

    size is the text's UTF-8 bytes plus ``row_bytes``; null texts count none.
    Shards have near equal sums of size.  Equal texts share a shard, unless
    their group alone is larger than a shard: then it is parted.  slot counts
    the rows of each shard from 0 without gaps.  Columns of these names are
    replaced; repeated rows are rows like any others; few documents may leave
    shards empty.
    """
    docs = docs.drop("size", "text_crc32", "shard", "slot")
    names = {n: free_name(docs, n) for n in ("one", "two", "part", "bundle", "block", "large_shard", "before")}
    one, two, part, bundle, block, large_shard, before = names.values()
    text = F.coalesce("text", F.lit(""))
    first, second = text_hashes(text)
    rows = docs.select(
        *(c for c in docs.columns if c != "text"), (F.octet_length(text) + row_bytes).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), first.alias(one), second.alias(two))

    total = rows.agg(F.sum("size")).first()[0] or 0
    share = max(1, total // shards)
    groups = rows.groupBy(one, two).agg(F.sum("size").alias("bytes"))
    large = groups.filter(F.col("bytes") * BUNDLES >= share).withColumn(
        "parts", F.when(F.col("bytes") > share * (1 + SLACK), F.ceil(F.col("bytes") * 4 / share)).otherwise(1))
    bundles = shards * BUNDLES

    # at most shards * BUNDLES large groups and as many bundles reach the driver
    large_rows = [tuple(r) for r in large.collect()]
    parted = docs.sparkSession.createDataFrame(
        [(r[0], r[1], r[3]) for r in large_rows], f"{one} long, {two} long, parts long")
    placed = (rows.join(F.broadcast(parted), [one, two], "left")
              .withColumn(part, F.pmod(F.xxhash64(*(c for c in rows.columns if c in ("doc_id", one))), "parts"))
              .withColumn(bundle, F.when(F.col("parts").isNull(), F.pmod(one, F.lit(bundles)))))
    items = placed.groupBy(
        F.when(F.col("parts").isNotNull(), F.col(one)).alias(one),
        F.when(F.col("parts").isNotNull(), F.col(two)).alias(two), part, bundle,
    ).agg(F.sum("size").alias("bytes")).collect()
    items.sort(key=lambda r: (-r["bytes"], repr(tuple(r))))
    chosen = pack_evenly([r["bytes"] for r in items], shards)
    by_item = docs.sparkSession.createDataFrame(
        [(*r[:4], shard) for r, shard in zip(items, chosen)],
        f"{one} long, {two} long, {part} long, {bundle} long, shard int")
    of_bundle = by_item.filter(F.col(bundle).isNotNull()).select(bundle, "shard")
    of_large = by_item.filter(F.col(bundle).isNull()).select(one, two, part, F.col("shard").alias(large_shard))

    blocks = group_count(docs, SLOT_BLOCK_ROWS)
    ids = [c for c in ("doc_id",) if c in docs.columns]
    sharded = (placed.join(F.broadcast(of_bundle), bundle, "left")
               .join(F.broadcast(of_large), [one, two, part], "left")
               .withColumn("shard", F.coalesce("shard", large_shard))
               .withColumn(block, F.pmod(F.xxhash64(*ids, one), F.lit(blocks))))
    # rows are numbered in blocks; a block starts where those before it end
    starts = (sharded.groupBy("shard", block).agg(F.count(F.lit(1)).alias("rows"))
              .withColumn(before, F.sum("rows").over(Window.partitionBy("shard").orderBy(block)) - F.col("rows"))
              .drop("rows"))
    within = F.row_number().over(Window.partitionBy("shard", block).orderBy(*ids, one, two))
    return (sharded.withColumn("slot", within.cast("long") - 1).join(starts, ["shard", block])
            .select(*(c for c in docs.columns if c != "text"), "size", "text_crc32", "shard",
                    (F.col("slot") + F.col(before)).alias("slot")))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and place in it, with shards of near equal bytes."""
    placed = shard_documents(read_documents(spark, data_dir).select("doc_id", "text"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
