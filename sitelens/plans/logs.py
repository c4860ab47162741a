"""Log ingest jobs, delivery-quality reports and per-session roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.scan import ordered_scan
from ..session import work_path
from ..sources import ingest
from ..sources.tables import read_table
from .common import SESSION_KEY, log_chunk, panel, touches, utc_date, viewport
from .panel import PANEL_STATE_SQL, panel_state_of
from .touch import DETECT_SWIPES_SQL, swipes
from .viewport import width_bands

SOURCES = {"viewport": "viewport_log", "touch": "touch_log", "panel": "panel_log"}


def _ingest(spark: SparkSession, data_dir: str, log: str, columns) -> DataFrame:
    paths = ingest.ingest_log(read_table(spark, data_dir, log), log, work_path(spark, log))
    return spark.read.parquet(paths["clean"]).select(*columns)


def viewport_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid viewport readings, each once, written partitioned by event day."""
    return _ingest(spark, data_dir, "viewport_log", ingest.VIEWPORT_COLUMNS)


def touch_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid touch events, each once, written partitioned by event day."""
    return _ingest(spark, data_dir, "touch_log", ingest.TOUCH_COLUMNS)


def panel_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel interactions with normalized actions, written by event day."""
    return _ingest(spark, data_dir, "panel_log", ingest.PANEL_COLUMNS)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log and UTC arrival day: events, late ones, early ones, largest lag."""
    parts = []
    for source, table in SOURCES.items():
        e = read_table(spark, data_dir, table).select("event_id", "ts", "received_at") \
            .dropDuplicates(["event_id"])
        parts.append(e.withColumn("source", F.lit(source)))
    allv = parts[0].unionByName(parts[1]).unionByName(parts[2])
    lag_us = F.unix_micros("received_at") - F.unix_micros("ts")
    return allv.groupBy("source", utc_date(F.col("received_at")).alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lag_us > 600_000_000).alias("late"),
        F.count_if(F.col("ts") > F.col("received_at")).alias("ahead"),
        (F.max(lag_us) / F.lit(1_000_000.0)).alias("max_lag_seconds"))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log: rows, distinct events, extra rows, repeated and differing events."""
    out = []
    for source, table in SOURCES.items():
        raw = read_table(spark, data_dir, table)
        per = raw.groupBy("event_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct(F.struct(*[c for c in raw.columns if c != "event_id"]))
            .alias("variants"))
        out.append(per.agg(
            F.sum("n").alias("rows"), F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("n") > 1).alias("repeated_events"),
            F.count_if(F.col("variants") > 1).alias("differing_repeats"))
            .withColumn("source", F.lit(source)))
    r = out[0].unionByName(out[1]).unionByName(out[2])
    return r.select("source", F.coalesce("rows", F.lit(0)).alias("rows"), "events",
                    (F.coalesce("rows", F.lit(0)) - F.col("events")).alias("extra_rows"),
                    "repeated_events", "differing_repeats")


SOURCE_RANK = {"viewport": 0, "touch": 1, "panel": 2}


def session_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of a session's events in one numbered timeline."""
    v = read_table(spark, data_dir, "viewport_log").select("session_id", "event_id", "ts", "seq",
                                         F.lit(None).cast("string").alias("detail"),
                                         F.lit("viewport").alias("source"))
    t = read_table(spark, data_dir, "touch_log").select("session_id", "event_id", "ts", "seq",
                                        F.col("phase").alias("detail"),
                                        F.lit("touch").alias("source"))
    p = read_table(spark, data_dir, "panel_log").select("session_id", "event_id", "ts", "seq",
                                      F.col("action").alias("detail"),
                                      F.lit("panel").alias("source"))
    allv = v.unionByName(t).unionByName(p)
    rank = (F.when(F.col("source") == "viewport", F.lit(0))
            .when(F.col("source") == "touch", F.lit(1)).otherwise(F.lit(2)))
    allv = allv.withColumn("__rank", rank)
    order = [F.col("ts"), F.col("__rank"), F.col("seq"), F.col("event_id")]
    scanned = ordered_scan(allv, SESSION_KEY, order, log_chunk(),
                           running={"step": F.lit(1).cast("long")},
                           distinct_by=["source", "event_id"])
    return scanned.select("session_id", "step", "source", "event_id", "ts", "detail")


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_table(spark, data_dir, "sessions")
    v = viewport(spark, data_dir)
    t = touches(spark, data_dir)
    p = panel(spark, data_dir)
    span = (v.select("session_id", "ts").unionByName(t.select("session_id", "ts"))
            .unionByName(p.select("session_id", "ts"))
            .groupBy("session_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    banded = width_bands(spark, data_dir).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.array_sort(F.collect_set("band")).alias("bands"))
    gestures = t.groupBy("session_id").agg(F.count_if(F.col("phase") == "start")
                                           .alias("gestures"))
    sw = swipes(read_table(spark, data_dir, "touch_log")).groupBy("session_id").agg(F.count(F.lit(1)).alias("swipes"))
    opens = panel_state_of(read_table(spark, data_dir, "panel_log")).groupBy("session_id").agg(
        F.count_if(F.col("changed") & F.col("is_on")).alias("panel_opens"))
    j = s.select("session_id", "site_id", "device_kind", "started_at")
    for part in (span, banded, gestures, sw, opens):
        j = j.join(part, "session_id", "left")
    zero = F.lit(0).cast("long")
    return j.select("session_id", "site_id", "device_kind", "first_ts", "last_ts",
                    F.coalesce("readings", zero).alias("readings"),
                    F.coalesce("bands", F.array().cast("array<string>")).alias("bands"),
                    F.coalesce("gestures", zero).alias("gestures"),
                    F.coalesce("swipes", zero).alias("swipes"),
                    F.coalesce("panel_opens", zero).alias("panel_opens"),
                    "started_at")


SUMMARY_COLUMNS = ["session_id", "site_id", "device_kind", "first_ts", "last_ts", "readings",
                   "bands", "gestures", "swipes", "panel_opens"]


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session combining its three logs, written by start day."""
    r = session_rollup(spark, data_dir).withColumn("start_day", utc_date(F.col("started_at")))
    out = work_path(spark, "session_summary")
    r.write.mode("overwrite").partitionBy("start_day").parquet(out)
    return spark.read.parquet(out).select(*SUMMARY_COLUMNS)


VIEWPORT_LOG_INGEST_SQL = """
SELECT DISTINCT event_id, session_id, ts, seq, width, height, received_at,
  CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_day,
  (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS lag_seconds
FROM viewport_log WHERE width IS NOT NULL AND width > 0 AND width <= 10000
"""

TOUCH_LOG_INGEST_SQL = """
SELECT DISTINCT event_id, session_id, ts, seq, phase, x, y, received_at,
  CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_day
FROM touch_log WHERE phase IN ('start', 'move', 'end', 'cancel')
  AND NOT (phase IN ('start', 'move') AND (x IS NULL OR y IS NULL))
"""

PANEL_LOG_INGEST_SQL = """
SELECT DISTINCT event_id, session_id, ts, seq, action, lower(trim(action, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ')) AS action_norm, href,
  received_at, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_day
FROM panel_log WHERE action IS NOT NULL AND lower(trim(action, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ')) IN
  ('toggle', 'close', 'link_click', 'body_click', 'body_touch', 'escape', 'key', 'resize')
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH a AS (SELECT DISTINCT 'viewport' AS source, event_id, ts, received_at FROM viewport_log
           UNION ALL SELECT DISTINCT 'touch', event_id, ts, received_at FROM touch_log
           UNION ALL SELECT DISTINCT 'panel', event_id, ts, received_at FROM panel_log)
SELECT source, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS arrival_day, count(*) AS events,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 600000000) AS late,
  count(*) FILTER (WHERE ts > received_at) AS ahead,
  max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_lag_seconds
FROM a GROUP BY ALL
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH v AS (SELECT event_id, count(*) AS n, count(DISTINCT (session_id, ts, seq, width, height,
             received_at)) AS k FROM viewport_log GROUP BY event_id),
t AS (SELECT event_id, count(*) AS n, count(DISTINCT (session_id, ts, seq, phase, x, y,
        received_at)) AS k FROM touch_log GROUP BY event_id),
p AS (SELECT event_id, count(*) AS n, count(DISTINCT (session_id, ts, seq, action, href,
        received_at)) AS k FROM panel_log GROUP BY event_id),
a AS (SELECT 'viewport' AS source, * FROM v UNION ALL SELECT 'touch', * FROM t
      UNION ALL SELECT 'panel', * FROM p)
SELECT source, sum(n) AS rows, count(*) AS events, sum(n) - count(*) AS extra_rows,
  count(*) FILTER (WHERE n > 1) AS repeated_events,
  count(*) FILTER (WHERE k > 1) AS differing_repeats
FROM a GROUP BY source
"""

SESSION_TIMELINE_SQL = """
WITH a AS (SELECT DISTINCT session_id, event_id, ts, seq, NULL::VARCHAR AS detail,
             'viewport' AS source, 0 AS r FROM viewport_log
           UNION ALL SELECT DISTINCT session_id, event_id, ts, seq, phase, 'touch', 1 FROM touch_log
           UNION ALL SELECT DISTINCT session_id, event_id, ts, seq, action, 'panel', 2 FROM panel_log)
SELECT session_id, row_number() OVER (PARTITION BY session_id ORDER BY ts, r, seq, event_id)
  AS step, source, event_id, ts, detail FROM a
"""

SESSION_SUMMARY_SQL = """
WITH v AS (SELECT DISTINCT * FROM viewport_log),
t AS (SELECT DISTINCT * FROM touch_log),
p AS (SELECT DISTINCT * FROM panel_log),
span AS (SELECT session_id, min(ts) AS first_ts, max(ts) AS last_ts FROM (
           SELECT session_id, ts FROM v UNION ALL SELECT session_id, ts FROM t
           UNION ALL SELECT session_id, ts FROM p) GROUP BY session_id),
b AS (SELECT v.session_id, count(*) AS readings,
        list_sort(list_distinct(list(bs.band) FILTER (WHERE bs.band IS NOT NULL))) AS bands
      FROM v LEFT JOIN band_sets bs ON bs.scheme = 'default'
        AND v.width >= coalesce(bs.lo, -1e300) AND v.width <= coalesce(bs.hi, 1e300)
      GROUP BY v.session_id),
g AS (SELECT session_id, count(*) FILTER (WHERE phase = 'start') AS gestures FROM t
      GROUP BY session_id),
sw AS (SELECT session_id, count(*) AS swipes FROM ({swipes}) GROUP BY session_id),
po AS (SELECT session_id, count(*) FILTER (WHERE changed AND is_on) AS panel_opens
       FROM ({panel_state}) GROUP BY session_id)
SELECT s.session_id, s.site_id, s.device_kind, span.first_ts, span.last_ts,
  coalesce(b.readings, 0), coalesce(b.bands, []::VARCHAR[]), coalesce(g.gestures, 0),
  coalesce(sw.swipes, 0), coalesce(po.panel_opens, 0)
FROM sessions s LEFT JOIN span USING (session_id) LEFT JOIN b USING (session_id)
  LEFT JOIN g USING (session_id) LEFT JOIN sw USING (session_id) LEFT JOIN po USING (session_id)
""".format(swipes=DETECT_SWIPES_SQL, panel_state=PANEL_STATE_SQL)
