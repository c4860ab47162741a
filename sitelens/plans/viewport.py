"""Jobs over viewport readings: width bands, band crossings, dwell time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bandfit import band_starts
from ..functions.bands import OPERATORS, band_condition
from ..operators import bands as bops
from ..operators.scan import ordered_scan
from ..sources.ingest import viewport_reason
from ..sources.tables import read_table
from .common import SESSION_KEY, all_bands, default_bands, log_chunk, log_order, viewport


def width_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct viewport reading labelled with its default-scheme band."""
    v = viewport(spark, data_dir)
    return bops.assign_bands(v, "width", default_bands(spark, data_dir))


def raw_width_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewport rows as delivered (copies included) with their default band;
    for jobs that drop copies inside their own (session, hour) shuffle."""
    v = read_table(spark, data_dir, "viewport_log")
    return bops.assign_bands(v, "width", default_bands(spark, data_dir))


def assign_width_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with the name of the default band holding its width."""
    return width_bands(spark, data_dir).select("event_id", "session_id", "ts", "width", "band")


def band_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and distinct sessions per default band (NULL band included)."""
    return assign_width_bands(spark, data_dir).groupBy("band").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("session_id").alias("sessions"))


def filter_width_band(spark: SparkSession, data_dir: str, op: str = "<=",
                      band: str = "medium") -> DataFrame:
    """Readings at most as wide as the top of the medium band (the condition
    under which the site moves its menu into the slide-out panel)."""
    raw = read_table(spark, data_dir, "viewport_log")
    kept = bops.filter_band(raw, "width", default_bands(spark, data_dir), op, band)
    return kept.dropDuplicates(["event_id"])


def band_filter_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many readings each band operator keeps against each default band.

    One pass: all band x operator conditions are counted in a single
    aggregate, then unpivoted to one row per pair.
    """
    bl = default_bands(spark, data_dir)
    v = viewport(spark, data_dir).filter(F.col("width").isNotNull())
    w = F.col("width")
    aggs, labels = [], []
    for i, b in enumerate(bl):
        for j, op in enumerate(OPERATORS):
            aggs.append(F.count_if(band_condition(w, op, b)).alias(f"c{i}_{j}"))
            labels.append((b.band, op, f"c{i}_{j}"))
    wide = v.agg(*aggs)
    rows = F.array(*(F.struct(F.lit(band).alias("band"), F.lit(op).alias("op"), F.col(c).alias("events"))
                     for band, op, c in labels))
    return wide.select(F.inline(rows))


def band_transitions(spark: SparkSession, data_dir: str, op: str = "<=",
                     band: str = "medium") -> DataFrame:
    """Enter/leave rows of each session against the at-most-medium condition."""
    v = read_table(spark, data_dir, "viewport_log")
    out = bops.band_transitions(v, SESSION_KEY, log_order(), log_chunk(), "width",
                                default_bands(spark, data_dir), op, band,
                                distinct_by=["event_id"])
    return out.select("event_id", "session_id", "ts", "seq", "width", "transition")


def band_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of a session's default band, naming the band left and entered."""
    banded = raw_width_bands(spark, data_dir)
    out = bops.band_changes(banded, SESSION_KEY, log_order(), log_chunk(),
                            distinct_by=["event_id"])
    return out.select("event_id", "session_id", "ts", "from_band", "to_band")


def session_band_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered bands each session passed through, repeats collapsed."""
    banded = raw_width_bands(spark, data_dir)
    changes = bops.band_changes(banded, SESSION_KEY, log_order(), log_chunk(),
                                distinct_by=["event_id"])
    path = changes.groupBy("session_id").agg(F.array_sort(F.collect_list(
        F.struct("ts", "seq", "event_id", "to_band"))).alias("__p"))
    return path.select("session_id", F.transform("__p", lambda s: s["to_band"]).alias("path"),
                       (F.size("__p") - 1).cast("int").alias("switches"))


def band_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds each session spends in each default band.

    A reading holds until the session's next banded reading; the last one
    holds zero time.
    """
    banded = raw_width_bands(spark, data_dir).filter(F.col("band").isNotNull())
    scanned = ordered_scan(banded, SESSION_KEY, log_order(), log_chunk(),
                           nxt={"__next_ts": F.col("ts")}, distinct_by=["event_id"])
    held = F.coalesce(F.unix_micros("__next_ts") - F.unix_micros("ts"), F.lit(0))
    return scanned.groupBy("session_id", "band").agg(
        F.count(F.lit(1)).alias("readings"),
        (F.sum(held) / F.lit(1_000_000.0)).alias("seconds"))


def assign_bands_all_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's band under every scheme, one row per overlap, NULL for gaps."""
    v = viewport(spark, data_dir)
    out = bops.assign_bands_all_schemes(v, "width", all_bands(spark, data_dir))
    return out.select("event_id", "scheme", "band", "width")


def band_set_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps and overlaps of every band scheme over widths 0..100000."""
    bands = read_table(spark, data_dir, "band_sets").dropDuplicates(["scheme", "band"])
    return bops.band_audit(bands, 0, 100_000)


def approx_sessions_per_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sessions per default band (HyperLogLog++, 1% rsd).

    Copies of a reading share its session and band, so the sketch runs on the
    rows as delivered: no deduplication shuffle, only partial sketches per
    band cross the network.
    """
    banded = raw_width_bands(spark, data_dir)
    return banded.groupBy("band").agg(
        F.approx_count_distinct("session_id", rsd=0.01).alias("sessions_approx"))


def approx_width_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile width per labelled device kind."""
    v = viewport(spark, data_dir).filter(F.col("width").isNotNull())
    s = read_table(spark, data_dir, "sessions").select("session_id", "device_kind")
    j = v.join(s, "session_id")
    q = F.percentile_approx("width", [0.5, 0.95], 10_000)
    return j.groupBy("device_kind").agg(F.count(F.lit(1)).alias("readings"),
                                        q.alias("__q")).select(
        "device_kind", "readings", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"))


def width_band_fit(spark: SparkSession, data_dir: str, bands: int = 7) -> DataFrame:
    """Width bands that fit the screens in use: widths lie as close as possible to the mean of their band.

    A session counts once for each whole width that it had.  Only the number of
    sessions of each valid width, so at most ``MAX_WIDTH`` rows, goes to the driver.
    """
    log = read_table(spark, data_dir, "viewport_log")
    widths = log.filter(viewport_reason(log).isNull()).select(
        "session_id", F.floor("width").alias("width")).distinct()
    rows = widths.groupBy("width").agg(F.count(F.lit(1)).alias("pairs")).orderBy("width").toPandas()
    starts = band_starts(rows["width"].to_numpy(float), rows["pairs"].to_numpy(float), bands)
    out = []
    for number, (begin, end) in enumerate(zip(starts, [*starts[1:], len(rows)]), 1):
        band = rows[begin:end]
        pairs = int(band["pairs"].sum())
        out.append((number, out[-1][2] + 1 if out else None, int(band["width"].iloc[-1]), pairs,
                    int((band["width"] * band["pairs"]).sum()) / pairs))
    if out:  # the last band is open
        out[-1] = (*out[-1][:2], None, *out[-1][3:])
    return spark.createDataFrame(out, "band_no int, lo long, hi long, pairs long, mean_width double")


# Reference SQL (DuckDB dialect) stating what the jobs above return, used by
# the test suite to check them over the same tables.
_BANDED_SQL = """
WITH v AS (SELECT DISTINCT * FROM viewport_log),
b AS (SELECT DISTINCT band, lo, hi FROM band_sets WHERE scheme = 'default')
SELECT v.event_id, v.session_id, v.ts, v.seq, v.width, b.band
FROM v LEFT JOIN b
  ON v.width >= coalesce(b.lo, -1e300) AND v.width <= coalesce(b.hi, 1e300)
"""

ASSIGN_WIDTH_BANDS_SQL = f"""
SELECT event_id, session_id, ts, width, band FROM ({_BANDED_SQL})
"""

BAND_USAGE_SUMMARY_SQL = f"""
SELECT band, count(*) AS events, count(DISTINCT session_id) AS sessions
FROM ({_BANDED_SQL}) GROUP BY band
"""

FILTER_WIDTH_BAND_SQL = """
SELECT DISTINCT v.* FROM viewport_log v,
  (SELECT hi FROM band_sets WHERE scheme = 'default' AND band = 'medium' LIMIT 1) h
WHERE v.width IS NOT NULL AND (h.hi IS NULL OR v.width <= h.hi)
"""

BAND_FILTER_MATRIX_SQL = """
WITH v AS (SELECT DISTINCT event_id, width FROM viewport_log WHERE width IS NOT NULL),
b AS (SELECT DISTINCT band, lo, hi FROM band_sets WHERE scheme = 'default'),
ops AS (SELECT * FROM (VALUES ('>='), ('<='), ('>'), ('<'), ('!'), ('=')) t(op))
SELECT b.band, ops.op, CAST(count(v.event_id) FILTER (WHERE
  CASE ops.op
    WHEN '>=' THEN b.lo IS NULL OR v.width >= b.lo
    WHEN '<=' THEN b.hi IS NULL OR v.width <= b.hi
    WHEN '>' THEN b.hi IS NOT NULL AND v.width >= b.hi + 1
    WHEN '<' THEN b.lo IS NOT NULL AND v.width <= b.lo - 1
    WHEN '!' THEN (b.lo IS NOT NULL AND v.width <= b.lo - 1)
               OR (b.hi IS NOT NULL AND v.width >= b.hi + 1)
    ELSE (b.lo IS NULL OR v.width >= b.lo) AND (b.hi IS NULL OR v.width <= b.hi)
  END) AS BIGINT) AS events
FROM b CROSS JOIN ops LEFT JOIN v ON true
GROUP BY b.band, ops.op
"""

BAND_TRANSITIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM viewport_log WHERE width IS NOT NULL),
h AS (SELECT hi FROM band_sets WHERE scheme = 'default' AND band = 'medium' LIMIT 1),
m AS (SELECT v.*, (h.hi IS NULL OR v.width <= h.hi) AS is_match FROM v, h),
p AS (SELECT *, coalesce(lag(is_match) OVER (PARTITION BY session_id
                ORDER BY ts, seq, event_id), false) AS before FROM m)
SELECT event_id, session_id, ts, seq, width,
       CASE WHEN is_match THEN 'enter' ELSE 'leave' END AS transition
FROM p WHERE is_match <> before
"""

BAND_CHANGE_EVENTS_SQL = f"""
WITH a AS (SELECT * FROM ({_BANDED_SQL}) WHERE band IS NOT NULL),
p AS (SELECT *, lag(band) OVER (PARTITION BY session_id ORDER BY ts, seq, event_id) AS prev
      FROM a)
SELECT event_id, session_id, ts, prev AS from_band, band AS to_band
FROM p WHERE prev IS NULL OR prev <> band
"""

SESSION_BAND_PATH_SQL = f"""
WITH a AS (SELECT * FROM ({_BANDED_SQL}) WHERE band IS NOT NULL),
p AS (SELECT *, lag(band) OVER (PARTITION BY session_id ORDER BY ts, seq, event_id) AS prev
      FROM a)
SELECT session_id, list(band ORDER BY ts, seq, event_id) AS path,
       CAST(count(*) - 1 AS INTEGER) AS switches
FROM p WHERE prev IS NULL OR prev <> band GROUP BY session_id
"""

BAND_DWELL_TIME_SQL = f"""
WITH a AS (SELECT * FROM ({_BANDED_SQL}) WHERE band IS NOT NULL),
p AS (SELECT *, lead(ts) OVER (PARTITION BY session_id ORDER BY ts, seq, event_id) AS nxt
      FROM a)
SELECT session_id, band, count(*) AS readings,
       sum(coalesce(epoch_us(nxt) - epoch_us(ts), 0)) / 1e6 AS seconds
FROM p GROUP BY session_id, band
"""

ASSIGN_BANDS_ALL_SCHEMES_SQL = """
WITH v AS (SELECT DISTINCT event_id, width FROM viewport_log),
s AS (SELECT DISTINCT scheme FROM band_sets),
b AS (SELECT DISTINCT scheme, band, lo, hi FROM band_sets),
m AS (SELECT v.event_id, s.scheme, b.band, v.width FROM v CROSS JOIN s
      LEFT JOIN b ON b.scheme = s.scheme AND v.width >= coalesce(b.lo, -1e300)
                 AND v.width <= coalesce(b.hi, 1e300))
SELECT * FROM m
"""
