"""Table loading with declared schemas and the shared cleaning steps."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from . import schemas

LOG_TABLES = ("viewport_log", "touch_log", "panel_log")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the library's declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def distinct_events(df: DataFrame, key: str = "event_id") -> DataFrame:
    """Collapse repeated deliveries: rows equal in ``key`` are copies."""
    return df.dropDuplicates([key])


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An interaction log with each event once."""
    return distinct_events(read_table(spark, data_dir, name))
