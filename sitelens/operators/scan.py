"""Ordered per-key scans that stay balanced when one key is huge.

Sequential rules over a session's events (previous band, current touch
anchor, running toggle counts) are prefix computations.  A plain
``Window.partitionBy(key)`` puts a whole key into one task, so a single busy
key (a kiosk session, a portal site) becomes a straggler.  ``ordered_scan``
splits each key into chunks (for event logs: one chunk per hour of event
time, and several where an hour or even one instant holds very many events,
as when a client's clock stands still), scans inside each chunk with a window on ``(key, chunk)``, reduces every chunk to
a one-row summary, carries the summaries across chunks with a small window
on ``key``, and joins the carry back.  Every task then holds at most one
chunk, and the carry table has one row per (key, chunk).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "__chunk"
TIE = "__tie"

HOUR_MICROS = 3_600_000_000
CHUNK_ROWS = 100_000  # about as many rows of a chunk stay together


def hour_chunk(ts: str = "ts", width_micros: int = HOUR_MICROS) -> Column:
    """Chunk id from event time: fixed-width buckets of ``width_micros``."""
    return F.floor(F.unix_micros(F.col(ts).cast("timestamp")) / F.lit(width_micros))


def ntz_hour_chunk(ts: str = "ts") -> Column:
    """Hour chunk for a TIMESTAMP_NTZ column, independent of the session zone.

    NULL times sort first and share chunk -1.
    """
    c = F.col(ts)
    hours = F.datediff(F.to_date(c), F.lit("1970-01-01")).cast("long") * 24 + F.hour(c)
    return F.coalesce(hours, F.lit(-1).cast("long"))


def with_chunks(df: DataFrame, key: Sequence[str], chunk: Column, order: Column) -> DataFrame:
    """Add CHUNK, a struct of the key and ``__at``: the chunk and its part.

    A chunk is cut at about every CHUNK_ROWS-th row, wherever the hash of its
    ``order`` struct says so; few chunks have such rows, and only these rows are
    sent to all tasks.  Copies of a row fall into the same part.

    CHUNK is never null, so that joins on it filter nothing.
    """
    d = df.withColumns({CHUNK: F.struct(*key, chunk.alias("__at")), "__order": order})
    cuts = (d.filter(F.xxhash64("__order") % CHUNK_ROWS == 0).groupBy(CHUNK)
            .agg(F.array_sort(F.collect_set("__order")).alias("__cuts")))
    # binary search for the number of cuts up to the row
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(20))])
    part = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get("__cuts", at + step - 1) <= F.col("__order"), at + step).otherwise(at))
    part = F.when(F.col("__cuts").isNotNull(), part).otherwise(0)
    at = F.struct(F.col(f"{CHUNK}.__at").alias("chunk"), part.alias("part"))
    return d.join(F.broadcast(cuts), CHUNK, "left").select(
        *df.columns, F.struct(*[F.col(f"{CHUNK}.{k}") for k in key], at.alias("__at")).alias(CHUNK))


def partition_chunks(df: DataFrame, distinct_by: Sequence[str] | None = None) -> DataFrame:
    """Hash-partition the rows of ``with_chunks`` by CHUNK, dropping copies within it.

    Copies of an event share its key and order, hence its chunk, so
    deduplicating inside this partitioning costs no extra shuffle, and the
    windows on CHUNK that follow reuse the same partitioning.

    Adds TIE, a hash of the row.  Ordering by TIE last makes results independent
    of how the rows are spread, and makes every use of the rows need all their
    columns, so that the rows and the summaries of their chunks come from one shuffle.
    """
    d = df.repartition(CHUNK)
    if distinct_by:
        d = d.dropDuplicates([CHUNK, *distinct_by])
    hashed = [f.name for f in df.schema.fields if f.name != CHUNK and "map<" not in f.dataType.simpleString()]
    return d.withColumn(TIE, F.xxhash64(*hashed))


def _next_known(column: str) -> Column:
    """The first non-null value after a row, found in one pass over the window; a
    frame from the next row to the end would be read again for every row."""
    return F.expr(f"lead(`{column}`) ignore nulls")


def ordered_scan(df: DataFrame, key: Sequence[str], order: Sequence[Column],
                 chunk: Column, *,
                 prev: Mapping[str, Column] | None = None,
                 nxt: Mapping[str, Column] | None = None,
                 running: Mapping[str, Column] | None = None,
                 totals: Mapping[str, Column] | None = None,
                 order_struct: Column | None = None,
                 distinct_by: Sequence[str] | None = None) -> DataFrame:
    """Add prefix / suffix columns computed along ``order`` within ``key``.

    ``prev[name]``   : last non-null value of the expression on rows strictly
                       before this one.
    ``nxt[name]``    : first non-null value of the expression on rows strictly
                       after this one.
    ``running[name]``: sum of the expression over rows up to and including
                       this one (nulls count as 0).
    ``totals[name]`` : sum of the expression over the whole key.

    ``order`` must totally order the rows of a key and ``chunk`` must be
    non-decreasing along it.  ``distinct_by`` drops copies of rows equal in
    those columns first (see ``partition_chunks``).  ``order_struct`` is a
    struct of the order columns that sorts like ``order`` (default: the
    plain struct of ``order``).

    The rows are shuffled once, by (key, chunk).  Chunk summaries are
    pre-aggregated map-side from the input (only one small row per key,
    chunk and input partition crosses the network), except for running sums
    over input with copies, which take them from the deduplicated windows.
    """
    prev = dict(prev or {})
    nxt = dict(nxt or {})
    running = dict(running or {})
    totals = dict(totals or {})
    key = list(key)

    if order_struct is None:
        order_struct = F.struct(*order)
    chunked = with_chunks(df, key, chunk, order_struct)
    d = partition_chunks(chunked, distinct_by)
    w_chunk = Window.partitionBy(CHUNK).orderBy(*order, TIE)
    whole = w_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = w_chunk.rowsBetween(Window.unboundedPreceding, -1)
    upto = w_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumns({f"__en_{n}": e for n, e in nxt.items()})
    cols = {"__rn": F.row_number().over(w_chunk)}
    for n, e in prev.items():
        cols[f"__lp_{n}"] = F.last(e, ignorenulls=True).over(before)
        cols[f"__cp_{n}"] = F.last(e, ignorenulls=True).over(whole)
    for n, e in nxt.items():
        cols[f"__ln_{n}"] = _next_known(f"__en_{n}").over(w_chunk)
        cols[f"__cn_{n}"] = F.first(e, ignorenulls=True).over(whole)
    for n, e in running.items():
        cols[f"__lr_{n}"] = F.sum(F.coalesce(e, F.lit(0))).over(upto)
        cols[f"__cr_{n}"] = F.sum(F.coalesce(e, F.lit(0))).over(whole)
    for n, e in totals.items():
        cols[f"__ct_{n}"] = F.sum(F.coalesce(e, F.lit(0))).over(whole)
    d = d.withColumns(cols)

    if distinct_by and (running or totals):
        summary = d.filter(F.col("__rn") == 1)
    else:
        # Copies do not change a first/last non-null value, so the summary
        # can be pre-aggregated before any shuffle.
        aggs = []
        for n, e in prev.items():
            aggs.append(F.max_by(e, F.when(e.isNotNull(), order_struct)).alias(f"__cp_{n}"))
        for n, e in nxt.items():
            aggs.append(F.min_by(e, F.when(e.isNotNull(), order_struct)).alias(f"__cn_{n}"))
        for n, e in running.items():
            aggs.append(F.sum(F.coalesce(e, F.lit(0))).alias(f"__cr_{n}"))
        for n, e in totals.items():
            aggs.append(F.sum(F.coalesce(e, F.lit(0))).alias(f"__ct_{n}"))
        summary = chunked.groupBy(CHUNK).agg(*aggs)
    one_key = [F.col(f"{CHUNK}.{k}") for k in key]
    w_key = Window.partitionBy(*one_key).orderBy(f"{CHUNK}.__at")
    carry = {}
    for n in prev:
        carry[f"__kp_{n}"] = F.last(f"__cp_{n}", ignorenulls=True).over(
            w_key.rowsBetween(Window.unboundedPreceding, -1))
    for n in nxt:
        carry[f"__kn_{n}"] = _next_known(f"__cn_{n}").over(w_key)
    for n in running:
        carry[f"__kr_{n}"] = F.sum(f"__cr_{n}").over(
            w_key.rowsBetween(Window.unboundedPreceding, -1))
    for n in totals:
        carry[f"__kt_{n}"] = F.sum(f"__ct_{n}").over(Window.partitionBy(*one_key))
    summary = summary.select(CHUNK, *[e.alias(a) for a, e in carry.items()])

    joined = d.join(summary, on=CHUNK, how="left")
    out = {}
    for n in prev:
        out[n] = F.coalesce(F.col(f"__lp_{n}"), F.col(f"__kp_{n}"))
    for n in nxt:
        out[n] = F.coalesce(F.col(f"__ln_{n}"), F.col(f"__kn_{n}"))
    for n in running:
        out[n] = F.col(f"__lr_{n}") + F.coalesce(F.col(f"__kr_{n}"), F.lit(0))
    for n in totals:
        out[n] = F.col(f"__kt_{n}")
    joined = joined.withColumns(out)
    return joined.select(*df.columns, *out.keys())
