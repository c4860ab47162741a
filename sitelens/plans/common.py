"""Shared building blocks of the query plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bands import Band, collect_bands
from ..operators.scan import hour_chunk
from ..sources.tables import read_log, read_table

SESSION_KEY = ["session_id"]


def log_order() -> list[Column]:
    """Client order of a session's events: event time, client counter, id."""
    return [F.col("ts"), F.col("seq"), F.col("event_id")]


def log_chunk() -> Column:
    return hour_chunk("ts")


def default_bands(spark: SparkSession, data_dir: str) -> list[Band]:
    return collect_bands(read_table(spark, data_dir, "band_sets"), "default")


def all_bands(spark: SparkSession, data_dir: str) -> list[Band]:
    return collect_bands(read_table(spark, data_dir, "band_sets"), None)


def viewport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewport readings, each event once."""
    return read_log(spark, data_dir, "viewport_log")


def touches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, data_dir, "touch_log")


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, data_dir, "panel_log")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds at microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
