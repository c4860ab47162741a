"""Jobs over navigation-panel interactions: open state, intervals, clicks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import trimmed
from ..functions.links import link_kind
from ..operators import sequences as seq
from ..operators.medians import exact_medians
from ..operators.scan import ordered_scan
from ..session import work_path, written
from ..sources.tables import read_table
from .common import SESSION_KEY, log_chunk, log_order, panel, seconds_between, viewport
from .touch import DETECT_SWIPES_SQL, swipes
from .viewport import width_bands

HIDE_ACTIONS = ("close", "body_click", "body_touch")


def normalized_action(action: Column) -> Column:
    return F.lower(trimmed(action))


def panel_effect(action: Column, href: Column) -> Column:
    """What an interaction does to the panel: 'toggle', 'hide' or 'none'.

    Close, clicks and taps outside the panel hide it; a link click hides it
    unless the link goes nowhere (NULL, '' or '#').  Escape is ignored.
    """
    a = normalized_action(action)
    inert = href.isNull() | href.isin("", "#")
    return (F.when(a == "toggle", F.lit("toggle"))
            .when(a.isin(*HIDE_ACTIONS), F.lit("hide"))
            .when((a == "link_click") & ~inert, F.lit("hide"))
            .otherwise(F.lit("none")))


def panel_state_of(events: DataFrame, distinct: bool = True) -> DataFrame:
    """Open state after each panel event; copies of an event count once."""
    e = events.select("event_id", "session_id", "ts", "seq", "action",
                      panel_effect(F.col("action"), F.col("href")).alias("effect"))
    out = seq.toggle_state(e, SESSION_KEY, log_order(), log_chunk(), F.col("effect"),
                           distinct_by=["event_id"] if distinct else None)
    return out.select("event_id", "session_id", "ts", "seq", "action", "effect", "is_on",
                      "changed")


def panel_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each session's panel is open after every interaction."""
    return panel_state_of(read_table(spark, data_dir, "panel_log"))


def panel_and_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel events and right swipes merged per session, state rebuilt over both.

    ``cause`` is the normalized action of a panel event, 'swipe' for swipes.
    """
    p = read_table(spark, data_dir, "panel_log").select(
        F.lit("panel").alias("source"), "event_id", "session_id", "ts", "seq",
        panel_effect(F.col("action"), F.col("href")).alias("effect"),
        normalized_action(F.col("action")).alias("cause"))
    s = swipes(read_table(spark, data_dir, "touch_log")).select(
        F.lit("swipe").alias("source"), "event_id", "session_id", "ts", "seq",
        F.lit("hide").alias("effect"), F.lit("swipe").alias("cause"))
    merged = p.unionByName(written(s, "right_swipes"))
    order = [F.col("ts"), F.col("source"), F.col("seq"), F.col("event_id")]
    return seq.toggle_state(merged, SESSION_KEY, order, log_chunk(), F.col("effect"),
                            distinct_by=["source", "event_id"])


def panel_state_with_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel state when right swipes in the touch log also hide the panel."""
    out = panel_and_swipes(spark, data_dir)
    return out.select("source", "event_id", "session_id", "ts", "effect", "is_on", "changed")


def panel_close_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How open panels get closed, per device kind: closings by cause.

    A closing is a row that turns the panel off (panel events and right
    swipes, as in ``panel_state_with_swipes``); its cause is the panel
    action (close, body_click, body_touch, link_click) or 'swipe'.  Rows of
    sessions absent from the session table are dropped; a NULL device kind
    is its own group.
    """
    closes = panel_and_swipes(spark, data_dir).filter(F.col("changed") & ~F.col("is_on"))
    s = read_table(spark, data_dir, "sessions").select("session_id", "device_kind")
    return closes.join(s, "session_id").groupBy("device_kind", "cause").agg(
        F.count(F.lit(1)).alias("closes"), F.countDistinct("session_id").alias("sessions"))


def panel_open_rate_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel openings per session and per thousand viewport readings, by device kind.

    Openings are counted with right swipes closing the panel.  Every session of
    the session table counts, also without any log row; log rows of other
    sessions don't.  A NULL device kind is its own group.
    """
    opened = (panel_and_swipes(spark, data_dir).filter(F.col("changed") & F.col("is_on"))
              .groupBy("session_id").agg(F.count(F.lit(1)).alias("openings")))
    read = viewport(spark, data_dir).groupBy("session_id").agg(F.count(F.lit(1)).alias("readings"))
    # a session listed twice has its log rows once
    s = (read_table(spark, data_dir, "sessions").groupBy("session_id", "device_kind")
         .agg(F.count(F.lit(1)).alias("sessions")))
    out = (s.join(opened, "session_id", "left").join(read, "session_id", "left")
           .groupBy("device_kind").agg(
               F.sum("sessions").alias("sessions"),
               F.coalesce(F.sum("openings"), F.lit(0)).alias("openings"),
               F.coalesce(F.sum("readings"), F.lit(0)).alias("readings")))
    return out.withColumns({
        "opens_per_session": F.col("openings") / F.col("sessions"),
        "opens_per_1000_readings": F.when(F.col("readings") > 0,
                                          1000 * F.col("openings") / F.col("readings"))})


def swipe_to_close_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long panels stay open until a swipe or a click closes them, by device kind.

    Panels that stay open and sessions absent from the session table are left
    out; a NULL device kind is its own group.
    """
    changes = written(panel_and_swipes(spark, data_dir).filter("changed"), "panel_changes")
    order = [F.col("ts"), F.col("source"), F.col("seq"), F.col("event_id")]
    closing = F.when(~F.col("is_on"), F.struct("ts", "source"))
    closed = (ordered_scan(changes, SESSION_KEY, order, log_chunk(), nxt={"closing": closing})
              .filter(F.col("is_on") & F.col("closing").isNotNull())
              .select("session_id",
                      F.when(F.col("closing.source") == "swipe", "swipe").otherwise("click").alias("closed_by"),
                      (F.unix_micros("closing.ts") - F.unix_micros("ts")).alias("micros")))
    s = read_table(spark, data_dir, "sessions").select("session_id", "device_kind").distinct()
    key = ["device_kind", "closed_by"]
    # small, and read for the mean and for each step of the median
    path = work_path(spark, "panel_close_times")
    closed.join(s, "session_id").groupBy(*key, "micros").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    counts = spark.read.parquet(path)
    middle = exact_medians(counts, key, "micros", "n", bucket_width=1_000_000).select(
        F.col("device_kind").alias("kind"), F.col("closed_by").alias("by"), "median")
    means = counts.groupBy(*key).agg(
        F.sum("n").alias("closings"),
        (F.sum(F.col("micros") * F.col("n")) / F.sum(F.when(F.col("micros").isNotNull(), F.col("n"))) / 1e6)
        .alias("mean_seconds"))
    same = F.col("device_kind").eqNullSafe(F.col("kind")) & (F.col("closed_by") == F.col("by"))
    return means.join(middle, same, "left").select(
        *key, "closings", "mean_seconds", (F.col("median") / 1e6).alias("median_seconds"))


def panel_open_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per period a session's panel stayed open."""
    changes = written(panel_state(spark, data_dir).filter(F.col("changed")), "panel_changes")
    closes = F.when(~F.col("is_on"), F.col("ts"))
    scanned = ordered_scan(changes, SESSION_KEY, log_order(), log_chunk(),
                           nxt={"closed_at": closes})
    opens = scanned.filter(F.col("is_on"))
    # The next change after an opening is always a closing, so the first
    # later closing time is this interval's end.
    return opens.select("session_id", F.col("event_id").alias("opened_event_id"),
                        F.col("ts").alias("opened_at"), "closed_at",
                        seconds_between(F.col("closed_at"), F.col("ts")).alias("seconds"))


def panel_opens_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel openings by the default band of the session's latest reading."""
    opens = panel_state(spark, data_dir).filter(F.col("changed") & F.col("is_on"))
    readings = width_bands(spark, data_dir).filter(F.col("band").isNotNull())
    tagged = seq.asof_value(written(opens.select("event_id", "session_id", "ts", "seq"), "panel_opens"), readings,
                            SESSION_KEY, "ts", ["seq", "event_id"], ["seq", "event_id"],
                            "band", "band")
    return tagged.groupBy("band").agg(F.count(F.lit(1)).alias("opens"),
                                      F.countDistinct("session_id").alias("sessions"))


def panel_link_click_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks on panel links per site and link kind."""
    clicks = panel(spark, data_dir).filter(normalized_action(F.col("action")) == "link_click")
    s = read_table(spark, data_dir, "sessions").select("session_id", "site_id")
    j = clicks.join(s, "session_id").withColumn(
        "kind", link_kind(F.col("href"), F.lit(None).cast("string"), "navPanel"))
    return j.groupBy("site_id", "kind").agg(F.count(F.lit(1)).alias("clicks"),
                                            F.countDistinct("session_id").alias("sessions"))


# Reference SQL (DuckDB dialect) for the jobs above.
_EFFECT_SQL = """
CASE WHEN lower(trim(action, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ')) = 'toggle' THEN 'toggle'
     WHEN lower(trim(action, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ')) IN ('close', 'body_click', 'body_touch') THEN 'hide'
     WHEN lower(trim(action, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ')) = 'link_click' AND NOT (href IS NULL OR href IN ('', '#'))
       THEN 'hide'
     ELSE 'none' END
"""

PANEL_STATE_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM panel_log),
e AS (SELECT *, {_EFFECT_SQL} AS effect FROM p),
c AS (SELECT *, sum(CASE WHEN effect = 'hide' THEN 1 ELSE 0 END) OVER (PARTITION BY session_id
        ORDER BY ts, seq, event_id ROWS UNBOUNDED PRECEDING) AS epoch FROM e),
s AS (SELECT *, sum(CASE WHEN effect = 'toggle' THEN 1 ELSE 0 END) OVER (
        PARTITION BY session_id, epoch ORDER BY ts, seq, event_id ROWS UNBOUNDED PRECEDING)
        % 2 = 1 AS is_on FROM c)
SELECT event_id, session_id, ts, seq, action, effect, is_on,
       is_on <> coalesce(lag(is_on) OVER (PARTITION BY session_id ORDER BY ts, seq, event_id),
                         false) AS changed
FROM s
"""

PANEL_OPEN_INTERVALS_SQL = f"""
WITH s AS ({PANEL_STATE_SQL}),
c AS (SELECT *, lead(ts) OVER (PARTITION BY session_id ORDER BY ts, seq, event_id) AS nxt
      FROM s WHERE changed)
SELECT session_id, event_id AS opened_event_id, ts AS opened_at, nxt AS closed_at,
       (epoch_us(nxt) - epoch_us(ts)) / 1e6 AS seconds
FROM c WHERE is_on
"""

PANEL_LINK_CLICK_KINDS_SQL = """
WITH p AS (SELECT DISTINCT * FROM panel_log WHERE lower(trim(action, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ')) = 'link_click')
SELECT s.site_id,
       CASE WHEN href IS NULL OR href IN ('', '#') THEN 'inert'
            WHEN href = '#navPanel' THEN 'panel' ELSE 'same_window' END AS kind,
       count(*) AS clicks, count(DISTINCT p.session_id) AS sessions
FROM p JOIN sessions s USING (session_id) GROUP BY ALL
"""

PANEL_OPENS_BY_BAND_SQL = f"""
WITH o AS (SELECT * FROM ({PANEL_STATE_SQL}) WHERE changed AND is_on),
v AS (SELECT DISTINCT v.event_id, v.session_id, v.ts, v.seq, b.band FROM viewport_log v
      JOIN band_sets b ON b.scheme = 'default' AND v.width >= coalesce(b.lo, -1e300)
       AND v.width <= coalesce(b.hi, 1e300)),
u AS (SELECT session_id, ts, 0 AS src, seq, event_id, band FROM v
      UNION ALL SELECT session_id, ts, 1, seq, event_id, NULL FROM o),
a AS (SELECT *, last_value(band IGNORE NULLS) OVER (PARTITION BY session_id
        ORDER BY ts, src, seq, event_id ROWS UNBOUNDED PRECEDING) AS asof_band FROM u)
SELECT asof_band AS band, count(*) AS opens, count(DISTINCT session_id) AS sessions
FROM a WHERE src = 1 GROUP BY asof_band
"""

_PANEL_AND_SWIPES_SQL = """
WITH p AS (SELECT DISTINCT * FROM panel_log),
sw AS (SELECT DISTINCT a.event_id, a.session_id, a.ts, t.seq
       FROM ({swipes}) a JOIN touch_log t USING (event_id)),
u AS (SELECT 'panel' AS source, event_id, session_id, ts, seq, {effect} AS effect,
        lower(trim(action, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ')) AS cause FROM p
      UNION ALL SELECT 'swipe', event_id, session_id, ts, seq, 'hide', 'swipe' FROM sw),
c AS (SELECT *, sum(CASE WHEN effect = 'hide' THEN 1 ELSE 0 END) OVER (PARTITION BY session_id
        ORDER BY ts, source, seq, event_id ROWS UNBOUNDED PRECEDING) AS epoch FROM u),
s AS (SELECT *, sum(CASE WHEN effect = 'toggle' THEN 1 ELSE 0 END) OVER (
        PARTITION BY session_id, epoch ORDER BY ts, source, seq, event_id
        ROWS UNBOUNDED PRECEDING) % 2 = 1 AS is_on FROM c)
SELECT source, event_id, session_id, ts, seq, effect, cause, is_on,
       is_on <> coalesce(lag(is_on) OVER (PARTITION BY session_id
                         ORDER BY ts, source, seq, event_id), false) AS changed
FROM s
""".format(swipes=DETECT_SWIPES_SQL, effect=_EFFECT_SQL)

PANEL_STATE_WITH_SWIPES_SQL = f"""
SELECT source, event_id, session_id, ts, effect, is_on, changed FROM ({_PANEL_AND_SWIPES_SQL})
"""

PANEL_CLOSE_CAUSES_SQL = f"""
SELECT s.device_kind, c.cause, count(*) AS closes, count(DISTINCT c.session_id) AS sessions
FROM ({_PANEL_AND_SWIPES_SQL}) c JOIN sessions s USING (session_id)
WHERE c.changed AND NOT c.is_on GROUP BY ALL
"""

PANEL_OPEN_RATE_BY_DEVICE_SQL = f"""
WITH o AS (SELECT session_id, count(*) AS n FROM ({_PANEL_AND_SWIPES_SQL})
           WHERE changed AND is_on GROUP BY ALL),
v AS (SELECT session_id, count(DISTINCT event_id) AS n FROM viewport_log GROUP BY ALL),
s AS (SELECT session_id, device_kind, count(*) AS n FROM sessions GROUP BY ALL),
t AS (SELECT device_kind, sum(s.n)::BIGINT AS sessions, coalesce(sum(o.n), 0)::BIGINT AS openings,
        coalesce(sum(v.n), 0)::BIGINT AS readings
      FROM s LEFT JOIN o USING (session_id) LEFT JOIN v USING (session_id) GROUP BY ALL)
SELECT *, openings / sessions AS opens_per_session,
       CASE WHEN readings > 0 THEN 1000 * openings / readings END AS opens_per_1000_readings
FROM t
"""

SWIPE_TO_CLOSE_LATENCY_SQL = f"""
WITH c AS (SELECT session_id, ts, is_on, lead(ts) OVER w AS closed_at, lead(source) OVER w AS closer
           FROM ({_PANEL_AND_SWIPES_SQL}) WHERE changed
           WINDOW w AS (PARTITION BY session_id ORDER BY ts, source, seq, event_id))
SELECT s.device_kind, CASE closer WHEN 'swipe' THEN 'swipe' ELSE 'click' END AS closed_by,
       count(*) AS closings, avg((epoch_us(closed_at) - epoch_us(ts)) / 1e6) AS mean_seconds,
       median(epoch_us(closed_at) - epoch_us(ts)) / 1e6 AS median_seconds
FROM c JOIN (SELECT DISTINCT session_id, device_kind FROM sessions) s USING (session_id)
WHERE is_on AND closer IS NOT NULL GROUP BY ALL
"""
