import random
import zlib
from collections import defaultdict

from sitelens.llm import bin_packing

SCHEMA = "doc_id long, text string, shard string, one int"


def test_best_fit_matches_a_scan_over_all_bins():
    draw = random.Random(1)
    sizes = sorted((draw.randint(1, 60) for _ in range(400)), reverse=True)
    free, want = [], []
    for size in sizes:
        fits = [(f, i) for i, f in enumerate(free) if f >= size]
        if not fits:
            free.append(100)
        chosen = min(fits)[1] if fits else len(free) - 1
        free[chosen] -= size
        want.append(chosen)
    assert bin_packing.pack(sizes, 100) == (want, len(free))


def test_even_shards_with_equal_texts_together(spark):
    draw = random.Random(2)
    rows = [(i, "é" * draw.randint(0, 400)) for i in range(800)]
    rows += [(1000 + i, "copy" * 20) for i in range(30)] + [(None, None), (None, None), (5, rows[5][1])]
    got = bin_packing.shard_documents(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), shards=6).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.size, r.text_crc32) for r in got) == sorted(
        (d is None, d or 0, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for d, t in rows)
    slots, sizes, shards = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        shards[r.text_crc32].add(r.shard)
    assert set(slots) == set(range(6)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.02 * sum(sizes.values()) / 6
    assert all(len(s) == 1 for s in shards.values())


def test_a_group_larger_than_a_shard_is_parted(spark):
    rows = [(i, "one text for all", "x", 1) for i in range(600)]
    got = bin_packing.shard_documents(spark.createDataFrame(rows, SCHEMA), shards=4).groupBy("shard").count().collect()
    assert len(got) == 4 and max(r["count"] for r in got) < 1.5 * min(r["count"] for r in got)


def test_empty_table(spark):
    assert bin_packing.shard_documents(spark.createDataFrame([], SCHEMA)).collect() == []
