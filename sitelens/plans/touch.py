"""Jobs over touch events: swipes, gesture counts, swipe rates and distances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sequences as seq
from ..operators.scan import ordered_scan
from ..session import written
from ..sources.tables import read_table
from .common import SESSION_KEY, log_chunk, log_order, touches
from .viewport import width_bands

SWIPE_COLUMNS = ["event_id", "session_id", "ts", "x", "y", "dx", "dy"]


def swipes(df: DataFrame, sides=("right",), distinct: bool = True, chunk: Column | None = None) -> DataFrame:
    """Swipes of a touch log, per side; copies of an event count once."""
    return seq.detect_swipes(
        df, SESSION_KEY, log_order(), log_chunk() if chunk is None else chunk,
        is_start=F.col("phase") == "start", is_move=F.col("phase") == "move",
        x=F.col("x"), y=F.col("y"), sides=sides,
        distinct_by=["event_id"] if distinct else None)


def raw_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "touch_log")


def detect_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per touch start, the first move that is a straight swipe to the right."""
    return swipes(raw_touches(spark, data_dir)).select(*SWIPE_COLUMNS)


def detect_swipes_all_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight swipes toward each side, each side with its own anchor state."""
    return swipes(raw_touches(spark, data_dir), seq.SIDES).select("side", *SWIPE_COLUMNS)


def gesture_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: phase counts, moves with no earlier start, right swipes."""
    t = raw_touches(spark, data_dir)
    scanned = ordered_scan(t, SESSION_KEY, log_order(), log_chunk(),
                           running={"__starts": (F.col("phase") == "start").cast("long")},
                           distinct_by=["event_id"])
    phase = F.col("phase")
    counts = scanned.groupBy("session_id").agg(
        F.count_if(phase == "start").alias("starts"),
        F.count_if(phase == "move").alias("moves"),
        F.count_if(phase.isin("end", "cancel")).alias("ends"),
        F.count_if(phase.isNull() | ~phase.isin("start", "move", "end", "cancel"))
        .alias("other_phases"),
        F.count_if((phase == "move") & (F.col("__starts") == 0)).alias("orphan_moves"))
    sw = swipes(t).groupBy("session_id").agg(F.count(F.lit(1)).alias("swipes"))
    return counts.join(sw, "session_id", "left").select(
        "session_id", "starts", "moves", "ends", "other_phases", "orphan_moves",
        F.coalesce("swipes", F.lit(0)).alias("swipes"))


def swipe_counts_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right swipes by the default band of the session's latest reading."""
    sw = written(swipes(raw_touches(spark, data_dir)).select(*SWIPE_COLUMNS, "seq"), "right_swipes")
    readings = width_bands(spark, data_dir).filter(F.col("band").isNotNull())
    tagged = seq.asof_value(sw, readings, SESSION_KEY, "ts", ["seq", "event_id"],
                            ["seq", "event_id"], "band", "band")
    return tagged.groupBy("band").agg(F.count(F.lit(1)).alias("swipes"),
                                      F.countDistinct("session_id").alias("sessions"))


def swipe_rate_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swipes per thousand touch starts for each device kind and side."""
    t = touches(spark, data_dir)
    s = read_table(spark, data_dir, "sessions").select("session_id", "device_kind")
    starts = t.join(s, "session_id").groupBy("device_kind").agg(
        F.count_if(F.col("phase") == "start").alias("starts"))
    sides = F.array(*[F.lit(x) for x in seq.SIDES])
    grid = starts.withColumn("side", F.explode(sides))
    sw = swipes(raw_touches(spark, data_dir), seq.SIDES).join(s, "session_id").groupBy("device_kind", "side").agg(
        F.count(F.lit(1)).alias("swipes"))
    g, w = grid.alias("g"), sw.alias("w")
    j = g.join(w, F.col("g.device_kind").eqNullSafe(F.col("w.device_kind"))
               & (F.col("g.side") == F.col("w.side")), "left")
    sw_n = F.coalesce(F.col("w.swipes"), F.lit(0))
    return j.select(F.col("g.device_kind").alias("device_kind"), F.col("g.side").alias("side"),
                    "starts", sw_n.alias("swipes"),
                    F.when(F.col("starts") > 0, F.lit(1000.0) * sw_n / F.col("starts"))
                    .alias("per_1000_starts"))


def approx_swipe_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of swipe travel per side."""
    sw = swipes(raw_touches(spark, data_dir), seq.SIDES)
    travel = F.when(F.col("side").isin("left", "right"), F.abs("dx")).otherwise(F.abs("dy"))
    q = F.percentile_approx(travel, [0.5, 0.9], 10_000)
    return sw.groupBy("side").agg(F.count(F.lit(1)).alias("swipes"), q.alias("__q")).select(
        "side", "swipes", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))


# Reference SQL (DuckDB dialect) for the jobs above.
_ANCHORED_SQL = """
WITH t AS (SELECT DISTINCT * FROM touch_log),
a AS (SELECT *, last_value(CASE WHEN phase = 'start' THEN
        struct_pack(ts := ts, seq := seq, event_id := event_id, ax := x, ay := y) END
        IGNORE NULLS) OVER (PARTITION BY session_id ORDER BY ts, seq, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS anc FROM t),
m AS (SELECT *, anc.ax - x AS dx, anc.ay - y AS dy FROM a
      WHERE phase = 'move' AND anc IS NOT NULL),
s AS (SELECT 'left' AS side, * FROM m WHERE abs(dy) < 20 AND dx > 50
      UNION ALL SELECT 'right', * FROM m WHERE abs(dy) < 20 AND dx < -50
      UNION ALL SELECT 'top', * FROM m WHERE abs(dx) < 20 AND dy > 50
      UNION ALL SELECT 'bottom', * FROM m WHERE abs(dx) < 20 AND dy < -50),
f AS (SELECT *, row_number() OVER (PARTITION BY side, session_id, anc.ts, anc.seq,
        anc.event_id ORDER BY ts, seq, event_id) AS rn FROM s)
SELECT side, event_id, session_id, ts, x, y, dx, dy FROM f WHERE rn = 1
"""

DETECT_SWIPES_ALL_SIDES_SQL = _ANCHORED_SQL

DETECT_SWIPES_SQL = f"""
SELECT event_id, session_id, ts, x, y, dx, dy FROM ({_ANCHORED_SQL}) WHERE side = 'right'
"""

GESTURE_SUMMARY_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM touch_log),
o AS (SELECT *, sum(CASE WHEN phase = 'start' THEN 1 ELSE 0 END) OVER (
        PARTITION BY session_id ORDER BY ts, seq, event_id ROWS UNBOUNDED PRECEDING) AS st
      FROM t),
c AS (SELECT session_id,
        count(*) FILTER (WHERE phase = 'start') AS starts,
        count(*) FILTER (WHERE phase = 'move') AS moves,
        count(*) FILTER (WHERE phase IN ('end', 'cancel')) AS ends,
        count(*) FILTER (WHERE phase IS NULL OR phase NOT IN ('start', 'move', 'end', 'cancel'))
          AS other_phases,
        count(*) FILTER (WHERE phase = 'move' AND st = 0) AS orphan_moves
      FROM o GROUP BY session_id),
w AS (SELECT session_id, count(*) AS swipes FROM ({DETECT_SWIPES_SQL}) GROUP BY session_id)
SELECT c.*, coalesce(w.swipes, 0) AS swipes FROM c LEFT JOIN w USING (session_id)
"""

SWIPE_RATE_BY_DEVICE_SQL = f"""
WITH t AS (SELECT DISTINCT t.*, s.device_kind FROM touch_log t
           JOIN sessions s USING (session_id)),
g AS (SELECT device_kind, count(*) FILTER (WHERE phase = 'start') AS starts
      FROM t GROUP BY device_kind),
sides AS (SELECT * FROM (VALUES ('left'), ('right'), ('top'), ('bottom')) v(side)),
w AS (SELECT s.device_kind, a.side, count(*) AS swipes FROM ({_ANCHORED_SQL}) a
      JOIN sessions s USING (session_id) GROUP BY s.device_kind, a.side)
SELECT g.device_kind, sides.side, g.starts, coalesce(w.swipes, 0) AS swipes,
       CASE WHEN g.starts > 0 THEN 1000.0 * coalesce(w.swipes, 0) / g.starts END
         AS per_1000_starts
FROM g CROSS JOIN sides
LEFT JOIN w ON w.device_kind IS NOT DISTINCT FROM g.device_kind AND w.side = sides.side
"""

SWIPE_COUNTS_BY_BAND_SQL = f"""
WITH s AS (SELECT DISTINCT a.event_id, a.session_id, a.ts, t.seq
           FROM ({DETECT_SWIPES_SQL}) a JOIN touch_log t USING (event_id)),
v AS (SELECT DISTINCT v.event_id, v.session_id, v.ts, v.seq, b.band FROM viewport_log v
      JOIN band_sets b ON b.scheme = 'default' AND v.width >= coalesce(b.lo, -1e300)
       AND v.width <= coalesce(b.hi, 1e300)),
u AS (SELECT session_id, ts, 0 AS src, seq, event_id, band FROM v
      UNION ALL SELECT session_id, ts, 1, seq, event_id, NULL FROM s),
a AS (SELECT *, last_value(band IGNORE NULLS) OVER (PARTITION BY session_id
        ORDER BY ts, src, seq, event_id ROWS UNBOUNDED PRECEDING) AS asof_band FROM u)
SELECT asof_band AS band, count(*) AS swipes, count(DISTINCT session_id) AS sessions
FROM a WHERE src = 1 GROUP BY asof_band
"""
