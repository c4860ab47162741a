"""The stored table of a stream, and a live job on arrivals that the test writes."""

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import rows_of_spark
from sitelens.plans.panel import panel_state_of
from sitelens.sources.schemas import PANEL_LOG
from sitelens.streaming import jobs
from sitelens.streaming.keyed import KeyedTable, latest_event

READING = "session_id long, event_id long, ts timestamp, seq long, width double"


def _reading(session, event, minute):
    return session, event, dt.datetime(2024, 1, 1, 0, minute), event, float(event)


def test_table_holds_the_latest_row_of_each_session(spark, tmp_path):
    path = str(tmp_path / "table")
    table = KeyedTable(path, latest_event, batches=3)
    for batch_id in range(10):
        if batch_id % 3 == 1:
            continue  # a batch without changes
        rows = [_reading(1, 100 + batch_id, batch_id), _reading(10 + batch_id, batch_id, 0), _reading(2, -batch_id, 59 - batch_id)]
        table.add(spark.createDataFrame(rows, READING), batch_id)
    got = {r.session_id: r.event_id for r in KeyedTable(path, latest_event).read(spark).collect()}
    assert got == {1: 109, 2: 0} | {10 + b: b for b in range(10) if b % 3 != 1}
    assert sorted(os.listdir(path)) == ["version=2", "version=3"]


def test_batch_that_runs_again_replaces_its_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    for batch_id, event in ((0, 1), (1, 9), (1, 5), (2, 3), (2, 3)):  # a new table object, as after a restart
        KeyedTable(path, latest_event, batches=2).add(
            spark.createDataFrame([_reading(1, event, event)], READING), batch_id)
    assert [r.event_id for r in KeyedTable(path, latest_event).read(spark).collect()] == [5]
    assert os.path.isdir(f"{path}/version=0")  # only what an object wrote itself is removed


def test_live_panel_state_over_arrivals_out_of_order(spark, tmp_path):
    """One session clicks all day while others click once; events arrive late, twice and after a restart."""
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        session = 1 if i % 3 else 100 + i
        ts = start + dt.timedelta(minutes=i)
        arrived = ts + dt.timedelta(minutes=(i * 7) % 10)
        action = ("toggle", "close", "toggle", "key", "toggle")[i % 5]
        rows += [(i, session, ts, i, action, None, arrived)] * (1 + (i % 50 == 0))
    log = spark.createDataFrame(rows, PANEL_LOG).cache()
    end = start + dt.timedelta(days=2)
    last = spark.createDataFrame([(-1, -1, end, 1, "key", None, end)], PANEL_LOG)
    cuts = [start, start + dt.timedelta(hours=4), start + dt.timedelta(hours=4, minutes=3), end]
    parts = [log.filter(F.col("received_at").between(a, b - dt.timedelta(microseconds=1))) for a, b in zip(cuts, cuts[1:])]
    for part in [*parts, last]:
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(PANEL_LOG).parquet(str(tmp_path / "in"))
        jobs.panel_state_stream(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out")).drop("batch").filter("session_id > 0")
    want = panel_state_of(log)
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)
