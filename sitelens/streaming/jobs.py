"""Structured Streaming jobs over the interaction logs.

Every job takes a streaming DataFrame of raw log rows (for instance
``spark.readStream.schema(VIEWPORT_LOG).parquet(arrivals)``), starts a query
that writes a table, and returns the query.  A stopped job resumes from its
checkpoint with no row lost or repeated.  By default a query processes what has
arrived and stops; ``trigger={"processingTime": "1 minute"}`` keeps it running.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.bands import Band, band_label
from ..operators import bands as bops
from ..operators.scan import hour_chunk
from ..plans import touch
from ..plans.common import SESSION_KEY, log_order
from ..plans.panel import panel_effect
from ..operators.sequences import toggle_state
from ..sources import ingest
from .keyed import KeyedTable, latest_event
from .ordered import (AHEAD_MINUTES, AVAILABLE, LATE_MINUTES, Rule, counted, for_each_batch, into_folder,
                      run_in_order)

MINUTE_MICROS = 60_000_000


def _minute():
    return hour_chunk("ts", MINUTE_MICROS)


def _transitions(bands: list[Band], op: str, band: str) -> Rule:
    return Rule(
        lambda events: bops.band_transitions(events, SESSION_KEY, log_order(), _minute(), "width", bands, op, band),
        lambda events, results: results.withColumn("holds", F.col("transition") == "enter"))


def _entries(bands: list[Band]) -> Rule:
    return Rule(
        lambda events: bops.band_changes(events.withColumn("band", band_label(F.col("width"), bands)),
                                         SESSION_KEY, log_order(), _minute()),
        lambda events, results: results.withColumn("holds", F.lit(True)))


def _swipes(side: str) -> Rule:
    def settings(events, results):
        starts = events.filter("phase = 'start'").withColumn("holds", F.lit(True))
        return starts.unionByName(results.select(*events.columns, F.lit(False).alias("holds")))
    return Rule(lambda events: touch.swipes(events, (side,), distinct=False, chunk=_minute()), settings)


def _panel() -> Rule:
    return Rule(
        lambda events: toggle_state(events.withColumn("effect", panel_effect(F.col("action"), F.col("href"))),
                                    SESSION_KEY, log_order(), _minute(), F.col("effect")),
        lambda events, results: results.filter("changed").withColumn("holds", F.col("is_on")))


def _selected(columns: list[str], path: str):
    write = into_folder(path)
    return lambda rows, batch_id: write(rows.select(*columns), batch_id)


def band_transitions_stream(viewport: DataFrame, bands: list[Band], path: str, checkpoint: str,
                            op: str = "<=", band: str = "medium", trigger: dict = AVAILABLE) -> StreamingQuery:
    """Enter/leave rows of each session against a band condition, live."""
    write = _selected(["event_id", "session_id", "ts", "seq", "width", "transition"], path)
    return run_in_order(viewport, _transitions(bands, op, band), write, checkpoint, trigger)


def detect_swipes_stream(touches: DataFrame, path: str, checkpoint: str, side: str = "right",
                         trigger: dict = AVAILABLE) -> StreamingQuery:
    """First straight swipe after each touch start, live."""
    return run_in_order(touches, _swipes(side), _selected(touch.SWIPE_COLUMNS, path), checkpoint, trigger)


def panel_state_stream(panel: DataFrame, path: str, checkpoint: str,
                       trigger: dict = AVAILABLE) -> StreamingQuery:
    """Panel open state after every interaction, live."""
    write = _selected(["event_id", "session_id", "ts", "seq", "action", "effect", "is_on", "changed"], path)
    return run_in_order(panel, _panel(), write, checkpoint, trigger)


def hourly_entries_stream(viewport: DataFrame, bands: list[Band], path: str, checkpoint: str,
                          trigger: dict = AVAILABLE) -> StreamingQuery:
    """Sessions' entries into each band per UTC hour of event time, each hour once it has closed."""
    write = into_folder(path)

    def count(entries: DataFrame, batch_id: int) -> None:
        hour = F.window("ts", "1 hour").start.alias("window_start")
        write(entries.groupBy(hour, F.col("to_band").alias("band")).agg(F.count(F.lit(1)).alias("entries")), batch_id)

    return run_in_order(viewport, _entries(bands), count, checkpoint, trigger, slot="1 hour")


def latest_readings(path: str) -> KeyedTable:
    """The table of each session's latest reading and its band."""
    return KeyedTable(path, latest_event)


def upsert_latest_readings(viewport: DataFrame, bands: list[Band], path: str, checkpoint: str,
                           trigger: dict = AVAILABLE) -> StreamingQuery:
    """Keep each session's latest counted reading with a width in ``latest_readings(path)``."""
    table = latest_readings(path)
    rows = viewport.filter(counted() & F.col("width").isNotNull()).select(
        "session_id", "event_id", "ts", "seq", "width", band_label(F.col("width"), bands).alias("band"))
    return for_each_batch(rows, lambda batch, batch_id: table.add(latest_event(batch), batch_id), checkpoint, trigger)


def _panel_sessions(rows: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("event_id", "ts", "seq", "is_on"), F.struct("ts", "seq", "event_id")).alias("last")
    return rows.groupBy("session_id").agg(last, F.max("last_change_at").alias("last_change_at")).select(
        "session_id", "last.*", "last_change_at")


def panel_sessions(path: str) -> KeyedTable:
    """The table of each session's last panel event, state after it and latest change."""
    return KeyedTable(path, _panel_sessions)


def upsert_panel_state(panel: DataFrame, path: str, checkpoint: str, trigger: dict = AVAILABLE) -> StreamingQuery:
    """Keep each session's current panel state and last change time in ``panel_sessions(path)``."""
    table = panel_sessions(path)

    def merge(results: DataFrame, batch_id: int) -> None:
        changed = results.withColumn("last_change_at", F.when(F.col("changed"), F.col("ts")))
        table.add(_panel_sessions(changed), batch_id)

    return run_in_order(panel, _panel(), merge, checkpoint, trigger)


def visits_stream(logs: Mapping[str, DataFrame], path: str, checkpoint: str, silence: str = "30 minutes",
                  trigger: dict = AVAILABLE) -> StreamingQuery:
    """Divide each session into visits wherever more than ``silence`` passes without an event.

    ``logs`` gives for each count column the live log whose events it counts.
    A visit is written once, when no event can join it any more.  The slowest
    log decides when that is, so logs may be read at different speeds.
    """
    delay = f"{LATE_MINUTES + AHEAD_MINUTES} minutes 1 second"
    parts = [log.filter(counted()).select("session_id", "event_id", "ts", F.lit(name).alias("log"))
             .withWatermark("ts", delay) for name, log in logs.items()]
    events = reduce(DataFrame.unionByName, parts).dropDuplicatesWithinWatermark(["log", "event_id"])
    visits = events.groupBy(F.session_window("ts", silence), "session_id").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
        *[F.count_if(F.col("log") == name).alias(name) for name in logs])
    return for_each_batch(visits.drop("session_window"), into_folder(path), checkpoint, trigger)


def ingest_stream(raw: DataFrame, log: str, out_dir: str, checkpoint: str, trigger: dict = AVAILABLE,
                  dedupe_delay: str = "1 hour") -> StreamingQuery:
    """Continuously validate, deduplicate and add one log to its clean table and its quarantine.

    Counted rows are deduplicated by ``event_id`` within the watermark on
    ``received_at`` (copies of an event share it).  Valid rows go to
    ``<out_dir>/<log>`` by event_day, others with their reason to
    ``<out_dir>/<log>_quarantine``.
    """
    reason_of, shape = ingest.LOGS[log]
    rows = (raw.filter(counted()).withWatermark("received_at", dedupe_delay)
            .dropDuplicatesWithinWatermark(["event_id"]))

    def split(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumns({"reason": reason_of(batch), "batch": F.lit(batch_id)}).persist()
        good = batch.filter("reason is null")
        # only the partitions of this batch are replaced if it runs again
        (shape(good).withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("event_day", "batch").parquet(f"{out_dir}/{log}"))
        into_folder(f"{out_dir}/{log}_quarantine")(batch.filter("reason is not null").drop("batch"), batch_id)
        batch.unpersist()

    return for_each_batch(rows, split, checkpoint, trigger)
