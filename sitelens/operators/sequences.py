"""Sequential rules over ordered event streams, written as set operations.

* ``detect_swipes``: the first straight swipe after each touch start.
* ``toggle_state``: on/off state rebuilt from toggle and hide events.
* ``pin_rows``: re-rank each group with flagged rows first.
* ``asof_value``: for each probe row, a value from the latest earlier row of
  another kind in the same key.

All of them run on ``ordered_scan``, so no key is ever held by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .scan import CHUNK, TIE, hour_chunk, ordered_scan, partition_chunks, with_chunks

SIDES = ("left", "right", "top", "bottom")


def swipe_condition(side: str, dx: Column, dy: Column, boundary, delta) -> Column:
    """Straight-swipe test, all comparisons strict; dx/dy are anchor minus move."""
    b, d = F.lit(boundary), F.lit(delta)
    if side == "left":
        return (F.abs(dy) < b) & (dx > d)
    if side == "right":
        return (F.abs(dy) < b) & (dx < -d)
    if side == "top":
        return (F.abs(dx) < b) & (dy > d)
    if side == "bottom":
        return (F.abs(dx) < b) & (dy < -d)
    raise ValueError(f"unknown swipe side {side!r}; expected one of {SIDES}")


def detect_swipes(df: DataFrame, key: Sequence[str], order: Sequence[Column], chunk: Column,
                  is_start: Column, is_move: Column, x: Column, y: Column,
                  sides: Sequence[str] = ("right",), boundary=20, delta=50,
                  order_struct: Column | None = None,
                  distinct_by: Sequence[str] | None = None) -> DataFrame:
    """Rows of moves that complete a straight swipe, with ``side``, ``dx``, ``dy``.

    A start sets the anchor (replacing any earlier one); a move is measured
    from the anchor (``dx = anchor x - x``, ``dy = anchor y - y``); the first
    matching move clears the anchor, so each start yields at most one swipe
    per side.  Moves before any start, and NULL coordinates, never match.

    Closed form: a move's anchor is the latest start before it (an as-of
    carry), and the swipe of an anchor is its earliest matching move -- a
    ``min_by`` per (key, anchor, side) with partial aggregation.
    """
    for s in sides:
        swipe_condition(s, F.lit(0), F.lit(0), boundary, delta)
    if order_struct is None:
        order_struct = F.struct(*order)
    rows = df.withColumns({"__is_start": F.coalesce(is_start, F.lit(False)),
                           "__is_move": F.coalesce(is_move, F.lit(False)),
                           "__x": x, "__y": y, "__o": order_struct})
    anchor = F.when(F.col("__is_start"),
                    F.struct(F.col("__o").alias("o"), F.col("__x").alias("x"),
                             F.col("__y").alias("y")))
    scanned = ordered_scan(rows, key, order, chunk, prev={"__anchor": anchor},
                           order_struct=order_struct, distinct_by=distinct_by)
    moves = scanned.filter(F.col("__is_move") & F.col("__anchor").isNotNull())
    moves = moves.withColumns({"dx": F.col("__anchor.x") - F.col("__x"),
                               "dy": F.col("__anchor.y") - F.col("__y")})
    hits = F.array_compact(F.array(*[
        F.when(swipe_condition(s, F.col("dx"), F.col("dy"), boundary, delta), F.lit(s))
        for s in sides]))
    matched = moves.withColumn("side", F.explode(hits))
    payload = [c for c in matched.columns if not c.startswith("__") and c not in key
               and c != "side"]
    first = matched.groupBy(*key, F.col("__anchor.o").alias("__ao"), "side").agg(
        F.min_by(F.struct(*payload), F.col("__o")).alias("__first"))
    return first.select(*key, "side", "__first.*")


def toggle_state(df: DataFrame, key: Sequence[str], order: Sequence[Column], chunk: Column,
                 effect: Column,
                 distinct_by: Sequence[str] | None = None) -> DataFrame:
    """Add ``is_on`` (state after the row) and ``changed`` (differs from before).

    The state starts off; ``toggle`` flips it, ``hide`` switches it off (and
    does nothing when already off), anything else leaves it alone.  Closed
    form: after the latest hide, the state is the parity of the toggles
    since.  Inside a chunk that is a window on (key, chunk); across chunks,
    each chunk is summarized by (toggles, has a hide, toggles up to its last
    hide) and the chunk's starting state comes from a small window over the
    summaries.  Rows and summaries come from one shuffle of the events.
    """
    d = df.withColumn("__e", effect)
    d = d.withColumns({"__t": F.coalesce((F.col("__e") == "toggle").cast("long"), F.lit(0)),
                       "__h": F.coalesce((F.col("__e") == "hide").cast("long"), F.lit(0))})
    d = partition_chunks(with_chunks(d, key, chunk, F.struct(*order)), distinct_by)
    w = Window.partitionBy(CHUNK).orderBy(*order, TIE)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    d = d.withColumns({"__tl": F.sum("__t").over(upto), "__hl": F.sum("__h").over(upto),
                       "__rn": F.row_number().over(w)})
    at_hide = F.when(F.col("__h") == 1, F.col("__tl"))
    d = d.withColumns({
        "__lh": F.last(at_hide, ignorenulls=True).over(upto),
        "__lhx": F.last(at_hide, ignorenulls=True).over(before),
        "__ct": F.sum("__t").over(whole), "__ch": F.max("__h").over(whole),
        "__cth": F.max(at_hide).over(whole),
    })
    summary = d.filter(F.col("__rn") == 1).select(CHUNK, "__ct", "__ch", "__cth")
    wk = Window.partitionBy(*[F.col(f"{CHUNK}.{k}") for k in key]).orderBy(f"{CHUNK}.__at")
    summary = summary.withColumn("__P", F.coalesce(
        F.sum("__ct").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    summary = summary.withColumn("__K", F.when(F.col("__ch") == 1, F.col("__P") + F.col("__cth")))
    summary = summary.withColumn("__lastK", F.coalesce(F.last("__K", ignorenulls=True).over(
        wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    summary = summary.select(CHUNK, ((F.col("__P") - F.col("__lastK")) % 2 == 1)
                             .alias("__start"))
    j = d.join(summary, on=CHUNK, how="left")

    def parity(n):
        return (n % 2) == 1

    after = F.when(F.col("__hl") > 0, parity(F.col("__tl") - F.col("__lh"))).otherwise(
        F.col("__start") != parity(F.col("__tl")))
    tl_x = F.col("__tl") - F.col("__t")
    hl_x = F.col("__hl") - F.col("__h")
    prior = F.when(hl_x > 0, parity(tl_x - F.col("__lhx"))).otherwise(
        F.col("__start") != parity(tl_x))
    j = j.withColumns({"is_on": after, "changed": after != prior})
    return j.select(*df.columns, "is_on", "changed")


def pin_rows(df: DataFrame, key: Sequence[str], order: Sequence[Column], chunk: Column,
             pinned: Column, mode: str = "last_first", out: str = "new_pos",
             original: str | None = None) -> DataFrame:
    """Add the 1-based position of each row after moving pinned rows first.

    ``last_first``: pinned rows are moved to the front one at a time, so they
    end up in reverse order; ``stable``: pinned rows keep their order.  The
    others follow in their original order.  A NULL flag means not pinned.
    ``original`` names an optional column for the 1-based original position.
    """
    if mode not in ("last_first", "stable"):
        raise ValueError("mode must be 'last_first' or 'stable'")
    flag = F.coalesce(pinned, F.lit(False))
    d = df.withColumn("__pin", flag)
    scanned = ordered_scan(
        d, key, order, chunk,
        running={"__rp": F.col("__pin").cast("long"), "__ru": (~F.col("__pin")).cast("long")},
        totals={"__np": F.col("__pin").cast("long")})
    if mode == "last_first":
        pinned_pos = F.col("__np") - F.col("__rp") + 1
    else:
        pinned_pos = F.col("__rp")
    pos = F.when(F.col("__pin"), pinned_pos).otherwise(F.col("__np") + F.col("__ru"))
    extra = [out]
    scanned = scanned.withColumn(out, pos.cast("int"))
    if original:
        scanned = scanned.withColumn(original, (F.col("__rp") + F.col("__ru")).cast("int"))
        extra.append(original)
    return scanned.select(*df.columns, *extra)


def asof_value(probes: DataFrame, facts: DataFrame, key: Sequence[str], ts: str,
               fact_order: Sequence[str], probe_order: Sequence[str], value: str,
               out: str, chunk=None) -> DataFrame:
    """For each probe, ``value`` of the same key's fact with the greatest
    ``(ts, *fact_order)`` among facts with ``ts <= probe ts`` (NULL if none).

    Probes and facts are merged into one ordered stream (facts first on equal
    ``ts``) and the latest fact value is carried forward.  ``chunk`` maps the
    name of the merged time column to a chunk id (hourly by default).
    """
    chunk = chunk or hour_chunk
    p = probes.select(*key, F.col(ts).alias("__ts"), F.lit(1).alias("__src"),
                      *[F.col(c).alias(f"__po{i}") for i, c in enumerate(probe_order)],
                      F.lit(None).cast(facts.schema[value].dataType).alias("__v"),
                      F.struct(*probes.columns).alias("__probe"))
    f = facts.select(*key, F.col(ts).alias("__ts"), F.lit(0).alias("__src"),
                     *[F.col(c).alias(f"__fo{i}") for i, c in enumerate(fact_order)],
                     F.col(value).alias("__v"))
    n = max(len(probe_order), len(fact_order))
    cols = []
    for i in range(n):
        cols.append(f"__k{i}")
    p = p.select(*key, "__ts", "__src", *[
        (F.col(f"__po{i}") if i < len(probe_order) else F.lit(None)).alias(f"__k{i}")
        for i in range(n)], "__v", "__probe")
    f = f.select(*key, "__ts", "__src", *[
        (F.col(f"__fo{i}") if i < len(fact_order) else F.lit(None)).alias(f"__k{i}")
        for i in range(n)], "__v", F.lit(None).cast(p.schema["__probe"].dataType).alias("__probe"))
    merged = p.unionByName(f)
    order = [F.col("__ts"), F.col("__src"), *[F.col(c) for c in cols]]
    scanned = ordered_scan(merged, key, order, chunk("__ts"), prev={out: F.col("__v")})
    return scanned.filter(F.col("__src") == 1).select("__probe.*", out)
