"""A stored table with one row for each key that the batches of a stream bring up to date.

Each batch adds the rows that it changes.  From time to time the whole table is
written anew, so a read takes the last such version and the few changes since,
however long the stream runs.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: The table is written anew each so many batches.
BATCHES = 20


def latest_event(rows: DataFrame) -> DataFrame:
    """Each session's last row in event order, whatever order the rows arrived in."""
    last = F.max_by(F.struct(*rows.columns), F.struct("ts", "seq", "event_id"))
    return rows.groupBy("session_id").agg(last.alias("last")).select("last.*")


class KeyedTable:
    """The table in a folder; ``merge`` leaves one row for each key of any union of its rows.

    A batch that runs again after a failure replaces what it wrote before.
    """

    def __init__(self, path: str, merge: Callable[[DataFrame], DataFrame], batches: int = BATCHES):
        self.path, self.merge, self.batches = path, merge, batches
        self.written: set[int] = set()

    def _version(self, number: int) -> str:
        return f"{self.path}/version={number}"

    def renews(self, batch_id: int) -> bool:
        """Whether this batch writes the table anew; batches between may add nothing."""
        return batch_id % self.batches == 0

    def before(self, batch_id: int, schema: StructType) -> DataFrame:
        """The table as it was when this batch began."""
        spark = SparkSession.active()
        if not batch_id:
            return spark.createDataFrame([], schema)
        stored = spark.read.schema(StructType([*schema.fields, StructField("batch", LongType())])).parquet(
            self._version((batch_id - 1) // self.batches))
        return self.merge(stored.filter(F.col("batch") < batch_id).drop("batch"))

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Store the rows of the keys that a batch changes."""
        version = batch_id // self.batches
        if self.renews(batch_id):
            changes = self.merge(self.before(batch_id, changes.schema).unionByName(changes))
            self.written.add(version)
        changes.write.mode("overwrite").parquet(f"{self._version(version)}/batch={batch_id}")
        if version - 2 in self.written:  # the version before stays for those who still read it
            self._remove(version - 2)

    def _remove(self, version: int) -> None:
        """Remove a version that this object wrote from its first batch on."""
        context = SparkSession.active().sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(self._version(version))
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
        self.written.remove(version)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table after its last batch."""
        stored = spark.read.parquet(self.path)
        last = max(int(v) for f in stored.inputFiles() for v in re.findall(r"/version=(\d+)/", f))
        return self.merge(stored.filter(F.col("version") == last).drop("version", "batch"))
