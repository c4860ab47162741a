"""ordered_scan against a plain per-key loop on random data (made up here)."""

import random

import pytest
from pyspark.sql import functions as F

from sitelens.operators import scan
from sitelens.operators.scan import ordered_scan


@pytest.mark.parametrize("seed,distinct", [(11, False), (12, True), (13, True)])
def test_ordered_scan_matches_loop(spark, seed, distinct):
    rnd = random.Random(seed)
    rows = []
    for eid in range(1500):
        k = rnd.choice([1, 2, 2, 2, 3])  # one busy key
        t = rnd.randint(0, 40)           # few distinct times: many ties, broken by id
        v = rnd.choice([None, None, rnd.randint(-5, 5)])
        rows.append((eid, k, t, v))
    if distinct:
        rows += [rnd.choice(rows) for _ in range(300)]  # copies of some rows
    df = spark.createDataFrame(rows, "id long, k long, t long, v long")
    out = ordered_scan(df, ["k"], [F.col("t"), F.col("id")], F.floor(F.col("t") / 7),
                       prev={"p": F.col("v")}, nxt={"n": F.col("v")},
                       running={"r": F.col("v")}, totals={"tot": F.col("v")},
                       distinct_by=["id"] if distinct else None)
    got = {r.id: (r.p, r.n, r.r, r.tot) for r in out.collect()}
    assert len(got) == out.count()
    uniq = sorted(set(rows), key=lambda r: (r[1], r[2], r[0]))
    want = {}
    for key in {r[1] for r in uniq}:
        seq = [r for r in uniq if r[1] == key]
        total = sum(r[3] or 0 for r in seq)
        run = 0
        for i, r in enumerate(seq):
            run += r[3] or 0
            before = [x[3] for x in seq[:i] if x[3] is not None]
            after = [x[3] for x in seq[i + 1:] if x[3] is not None]
            want[r[0]] = (before[-1] if before else None, after[0] if after else None, run, total)
    assert got == want


def test_a_busy_instant_is_scanned_in_several_chunks(spark, monkeypatch):
    """A client whose clock stands still: all its events have one time."""
    monkeypatch.setattr(scan, "CHUNK_ROWS", 50)
    df = spark.range(2000).select("id", F.lit(1).alias("k"), F.lit(0).alias("t"), F.when(F.col("id") % 7 == 0, F.col("id")).alias("v"))
    order = [F.col("t"), F.col("id")]
    sizes = [r["count"] for r in scan.with_chunks(df, ["k"], F.col("t"), F.struct(*order)).groupBy(scan.CHUNK).count().collect()]
    assert sum(sizes) == 2000 and max(sizes) < 1000
    out = ordered_scan(df.union(df), ["k"], order, F.col("t"), prev={"p": F.col("v")}, nxt={"n": F.col("v")},
                       running={"r": F.lit(1)}, distinct_by=["id"])
    got = sorted((r.id, r.p, r.n, r.r) for r in out.collect())
    assert got == [(i, (i - 1) // 7 * 7 if i else None, (i // 7 + 1) * 7 if i < 1995 else None, i + 1)
                   for i in range(2000)]


def test_next_values_are_found_in_one_pass(spark):
    """No window frame starts after its row: such a frame is read again for every row."""
    df = spark.range(5).select("id", F.lit(1).alias("k"))
    out = ordered_scan(df, ["k"], [F.col("id")], F.lit(0), nxt={"n": F.col("id")})
    assert "RowFrame, 1, unboundedfollowing" not in out._jdf.queryExecution().analyzed().toString()
    assert sorted((r.id, r.n) for r in out.collect()) == [(0, 1), (1, 2), (2, 3), (3, 4), (4, None)]
