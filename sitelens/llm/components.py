"""Connected components of a link table, as a sequence of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import written


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that a link (a, b) names: columns node, component.

    Each step moves every node to the smallest node among itself and its
    neighbours and keeps the links between the nodes moved to, until none is
    left.  Node ids should be in random order (hashes are), so that chains
    shrink by a constant share a step.  Both directions of links are implied;
    repeated links and loops change nothing; no links give an empty table.
    """
    links = written(links.select("a", "b").filter("a != b").distinct(), "links")
    moves = []
    while not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
                       .withColumnRenamed("a", "node"), "moves")
        moves.append(step)
        left, right = step.toDF("a", "new_a"), step.toDF("b", "new_b")
        links = written(links.join(left, "a").join(right, "b")
                        .filter("new_a != new_b")
                        .select(F.least("new_a", "new_b").alias("a"),
                                F.greatest("new_a", "new_b").alias("b")).distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    final = moves.pop()
    while moves:
        later = final.toDF("to", "end")
        final = moves.pop().join(later, "to", "left").select(
            "node", F.coalesce("end", "to").alias("to"))
    return final.toDF("node", "component")
