"""A stored table of results that stay right while facts arrive late, repeated and in any order.

Each batch of facts is stored, and the results of just the keys that it touches
are worked out anew from all their facts.  So the table depends only on the
facts received so far, not on how they were split into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .keyed import KeyedTable


class Rollup:
    """The facts and results in a folder.

    Facts equal in ``fact_id`` are copies and count once.  ``results`` gives the
    rows of any set of keys from all facts of these keys, and keeps the column
    ``key``.  A key with a fact must have a result.
    """

    def __init__(self, path: str, key: str, fact_id: str, results: Callable[[DataFrame], DataFrame]):
        self.path, self.key, self.fact_id, self.results = path, key, fact_id, results
        self.table = KeyedTable(f"{path}/results", self._newest)

    def _newest(self, rows: DataFrame) -> DataFrame:
        """The rows of each key that its last batch gave."""
        last = F.max("as_of").over(Window.partitionBy(self.key))
        return rows.withColumn("__last", last).filter("as_of = __last").drop("__last")

    def add(self, facts: DataFrame, batch_id: int) -> None:
        """Take in the next batch, numbered from 0; one that runs again replaces its own rows."""
        spark = facts.sparkSession
        facts.write.mode("overwrite").parquet(f"{self.path}/facts/batch={batch_id}")
        stored = (spark.read.schema(facts.schema.add("batch", "long")).parquet(f"{self.path}/facts")
                  .filter(F.col("batch") <= batch_id))
        touched = stored.filter(F.col("batch") == batch_id).select(self.key).distinct()
        known = stored.drop("batch").join(touched, self.key, "left_semi").dropDuplicates([self.fact_id])
        self.table.add(self.results(known).withColumn("as_of", F.lit(batch_id)), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The results after the last batch."""
        return self.table.read(spark).drop("as_of")
