"""Batch ingest of the interaction logs: validate, deduplicate, quarantine, write.

Each log is read with its declared schema, repeated deliveries are collapsed
by ``event_id``, invalid events go to a quarantine table with their reason,
and valid events are written partitioned by the UTC day of their event time.
The output depends only on the set of distinct events, so ingesting the same
rows again, or in another split, gives the same table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import trimmed

PANEL_ACTIONS = ("toggle", "close", "link_click", "body_click", "body_touch", "escape", "key",
                 "resize")
TOUCH_PHASES = ("start", "move", "end", "cancel")
MAX_WIDTH = 10_000

VIEWPORT_COLUMNS = ["event_id", "session_id", "ts", "seq", "width", "height", "received_at",
                    "event_day", "lag_seconds"]
TOUCH_COLUMNS = ["event_id", "session_id", "ts", "seq", "phase", "x", "y", "received_at",
                 "event_day"]
PANEL_COLUMNS = ["event_id", "session_id", "ts", "seq", "action", "action_norm", "href",
                 "received_at", "event_day"]


def utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def lag_seconds(ts: Column, received_at: Column) -> Column:
    return (F.unix_micros(received_at) - F.unix_micros(ts)) / F.lit(1_000_000.0)


def viewport_reason(df: DataFrame) -> Column:
    w = F.col("width")
    return F.when(w.isNull(), F.lit("null_width")).when(
        (w <= 0) | (w > MAX_WIDTH), F.lit("bad_width"))


def touch_reason(df: DataFrame) -> Column:
    phase = F.col("phase")
    pointed = phase.isin("start", "move")
    return F.when(phase.isNull() | ~phase.isin(*TOUCH_PHASES), F.lit("bad_phase")).when(
        pointed & (F.col("x").isNull() | F.col("y").isNull()), F.lit("null_coordinate"))


def panel_reason(df: DataFrame) -> Column:
    a = F.col("action")
    return F.when(a.isNull(), F.lit("null_action")).when(
        ~F.lower(trimmed(a)).isin(*PANEL_ACTIONS), F.lit("unknown_action"))


def shape_viewport(df: DataFrame) -> DataFrame:
    return df.withColumns({"event_day": utc_day(F.col("ts")),
                           "lag_seconds": lag_seconds(F.col("ts"), F.col("received_at"))}
                          ).select(*VIEWPORT_COLUMNS)


def shape_touch(df: DataFrame) -> DataFrame:
    return df.withColumn("event_day", utc_day(F.col("ts"))).select(*TOUCH_COLUMNS)


def shape_panel(df: DataFrame) -> DataFrame:
    return df.withColumns({"action_norm": F.lower(trimmed(F.col("action"))),
                           "event_day": utc_day(F.col("ts"))}).select(*PANEL_COLUMNS)


LOGS = {
    "viewport_log": (viewport_reason, shape_viewport),
    "touch_log": (touch_reason, shape_touch),
    "panel_log": (panel_reason, shape_panel),
}


def validate(raw: DataFrame, log: str) -> tuple[DataFrame, DataFrame]:
    """(valid shaped events, quarantined events with ``reason``), each event once."""
    reason_of, shape = LOGS[log]
    d = raw.dropDuplicates(["event_id"]).withColumn("reason", reason_of(raw))
    valid = shape(d.filter(F.col("reason").isNull()))
    bad = d.filter(F.col("reason").isNotNull())
    return valid, bad


def _known_events(spark: SparkSession, path: str) -> DataFrame | None:
    """The ids already stored at ``path``; None before the first ingest."""
    try:
        return spark.read.schema("event_id long").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def ingest_log(raw: DataFrame, log: str, out_dir: str) -> dict[str, str]:
    """Add new events to the clean log, partitioned by ``event_day``, and to its quarantine.

    Events stored before, in either table, are left out.
    """
    paths = {"clean": f"{out_dir}/{log}", "quarantine": f"{out_dir}/{log}_quarantine"}
    for path in paths.values():
        known = _known_events(raw.sparkSession, path)
        if known is not None:
            raw = raw.join(known, "event_id", "left_anti")
    valid, bad = validate(raw, log)
    # rows of a day go to one task, or to several if they are many
    (valid.hint("rebalance", F.col("event_day")).write.mode("append").partitionBy("event_day")
     .parquet(paths["clean"]))
    bad.write.mode("append").parquet(paths["quarantine"])
    return paths
