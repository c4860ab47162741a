"""Apply the batch jobs' sequential rules to a live stream of events.

Events arrive in ``received_at`` order but must be applied in event order.
Spark's stream state holds them, by minute of event time, until no earlier one
can still arrive.  Each micro-batch then gets all events of the minutes that
have closed, of every session, and runs the batch operator on them, which
splits a busy session by minute over many tasks.

What a session's earlier events mean for its next ones is in one of them: the
touch that began a gesture, the click that opened the panel.  That event is
stored as the session's held event and put before its new ones, so the batch
operator needs no other state.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .keyed import KeyedTable, latest_event

LATE_MINUTES = 10
AHEAD_MINUTES = 5
#: Process what has arrived, then stop.
AVAILABLE = {"availableNow": True}


def counted(late_minutes: int = LATE_MINUTES, ahead_minutes: int = AHEAD_MINUTES) -> Column:
    r, t = F.col("received_at"), F.col("ts")
    return (t >= r - F.expr(f"INTERVAL {late_minutes} MINUTES")) & (
        t <= r + F.expr(f"INTERVAL {ahead_minutes} MINUTES"))


def closed_events(events: DataFrame, slot: str = "1 minute") -> DataFrame:
    """Counted events, each once, as soon as their slot of event time has closed.

    Of the events yet to come none is earlier than the latest one seen less both
    tolerances, so every slot that ends before that is complete, for quiet
    sessions too.  Copies of an event share received_at and so meet in its slot.
    """
    rest = [c for c in events.columns if c not in ("session_id", "event_id")]
    return (events.filter(counted())
            .withWatermark("ts", f"{LATE_MINUTES + AHEAD_MINUTES} minutes 1 second")
            .groupBy(F.window("ts", slot), "session_id", "event_id")
            .agg(F.first(F.struct(*rest)).alias("event"))
            .select("session_id", "event_id", "event.*"))


@dataclass
class Rule:
    """A batch operator, and which events set the state of their session.

    ``results(events)`` keeps the events' columns.  ``settings(events, results)``
    gives events with ``holds``: whether later events depend on this one.  The
    last one of a session counts.
    """

    results: Callable[[DataFrame], DataFrame]
    settings: Callable[[DataFrame, DataFrame], DataFrame]


def into_folder(path: str) -> Callable[[DataFrame, int], None]:
    """Write each batch's rows once to ``path``; a batch that runs again replaces its own."""
    return lambda rows, batch_id: rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def for_each_batch(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                   trigger: dict = AVAILABLE, mode: str = "append") -> StreamingQuery:
    return (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .foreachBatch(process).trigger(**trigger).start())


def run_in_order(events: DataFrame, rule: Rule, write: Callable[[DataFrame, int], None], checkpoint: str,
                 trigger: dict = AVAILABLE, slot: str = "1 minute") -> StreamingQuery:
    """Start a query that hands ``write`` the rule's results for each batch of closed slots.

    The results of all batches together are those of the rule over all counted
    events.  Held events lie in the checkpoint folder.
    """
    held = KeyedTable(f"{checkpoint}/held", latest_event)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if not batch.count() and not held.renews(batch_id):
            return  # the batch only moved the watermark
        stored = held.before(batch_id, batch.withColumn("holds", F.lit(True)).schema)
        earlier = stored.filter("holds").join(batch.select("session_id").distinct(), "session_id", "left_semi")
        rows = batch.withColumn("new", F.lit(True)).unionByName(
            earlier.drop("holds").withColumn("new", F.lit(False)))
        results = rule.results(rows).persist()
        write(results.filter("new").drop("new"), batch_id)
        held.add(latest_event(rule.settings(rows, results).select(*batch.columns, "holds")), batch_id)
        results.unpersist()
        batch.unpersist()

    return for_each_batch(closed_events(events, slot), process, checkpoint, trigger)
