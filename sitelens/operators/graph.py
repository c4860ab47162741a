"""Graph jobs over a link graph: shortest click depth and link-based rank.

Both run as iterative DataFrame jobs (one join + aggregate per step) whose
lineage is cut by writing the new state to the shared checkpoint folder after
every level or every few steps, so a lost executor replays little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path

DAMPING = 0.85
STEPS = 3  # of the link rank between two writes


def _materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def bfs_depth(spark: SparkSession, nodes: DataFrame, edges: DataFrame,
              roots: DataFrame) -> DataFrame:
    """Fewest edges from a root to every node reachable from it.

    ``nodes(node, group)``, ``edges(src, dst)``, ``roots(node)``; returns
    ``(group, node, depth)``.  Level-synchronous BFS: each step joins the
    frontier with the edges and drops nodes already reached.
    """
    base = work_path(spark, "bfs")
    e = _materialize(spark, edges.select("src", "dst").distinct(), f"{base}/edges")
    frontier = _materialize(spark, roots.select("node"), f"{base}/reached/depth=0")
    reached, step = spark.read.parquet(f"{base}/reached"), 0
    while not frontier.isEmpty():
        step += 1
        new = (frontier.join(e, frontier["node"] == e["src"])
               .select(F.col("dst").alias("node")).distinct()
               .join(reached.select("node"), "node", "left_anti"))
        frontier = _materialize(spark, new, f"{base}/reached/depth={step}")
        reached = spark.read.parquet(f"{base}/reached")
    return reached.join(nodes, "node").select("group", "node", F.col("depth").cast("int"))


def _next_terms(terms: DataFrame, edges: DataFrame) -> DataFrame:
    """Pass every node's term along its edges; ``before`` is the term that a node had."""
    given = (edges.join(terms.select(F.col("node").alias("src"), "term").hint("merge"), "src")
             .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("term") / F.col("out")).alias("given")))
    return terms.join(given.hint("merge"), "node", "left").select(
        "group", "node", (F.col("total") + F.col("term")).alias("total"), F.col("term").alias("before"),
        (F.lit(DAMPING) * F.coalesce("given", F.lit(0.0))).alias("term"))


def _scores(terms: DataFrame) -> DataFrame:
    """``score``, the sum of all terms if a group's terms go on shrinking as they
    last did, and ``off``, how far the node is from fulfilling its equation."""
    shrunk = terms.groupBy("group").agg(
        F.coalesce(F.try_divide(F.sum("term"), F.sum("before")), F.lit(0.0)).alias("shrunk"))
    rest = F.lit(1) - F.col("shrunk")
    return terms.join(shrunk.hint("merge"), "group").select(
        "group", "node", (F.col("total") + F.col("term") / rest).alias("score"),
        (F.abs(F.col("term") - F.col("shrunk") * F.col("before")) / rest).alias("off"))


def _iterate_rank(spark: SparkSession, nodes: DataFrame, edges: DataFrame,
                  tol: float, max_iter: int) -> DataFrame:
    """Sum of the terms of each node; an error if ``max_iter`` steps don't reach ``tol``.

    A group's ranks are in proportion to the solution of ``x = 1 + DAMPING * (x
    passed along the edges)``: what nodes without edges give to all only scales
    it.  So no step needs a figure of the whole group.  The joins are sort-merge
    joins, because a broadcast in every step would go through the driver.
    """
    base = work_path(spark, "rank")
    deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    e = _materialize(spark, edges.join(deg.hint("merge"), "src"), f"{base}/edges")
    terms = _materialize(spark, nodes.select("group", "node", F.lit(0.0).alias("total"), F.lit(1.0).alias("term")),
                         f"{base}/terms-0")
    for i in range(1, max_iter + 1, STEPS):
        for _ in range(STEPS):
            terms = _next_terms(terms, e)
        terms = _materialize(spark, terms, f"{base}/terms-{i}")
        scores = _scores(terms)
        sums = scores.groupBy("group").agg(F.sum("score").alias("sum"), F.sum("off").alias("off"))
        # each step shrinks a group's distance to its solution by DAMPING at least;
        # dividing by the sum can double it
        distance = sums.agg(F.max(F.col("off") / F.col("sum"))).first()[0]
        if distance is None or 2 * distance * DAMPING / (1 - DAMPING) < tol:
            return scores.join(sums.select("group", "sum").hint("merge"), "group").select(
                "group", "node", (F.col("score") / F.col("sum")).alias("rank"))
    raise RuntimeError(f"link ranks were still off by {distance} after {max_iter} steps")


def link_rank(spark: SparkSession, nodes: DataFrame, edges: DataFrame,
              tol: float = 1e-9, max_iter: int = 400) -> DataFrame:
    """Rank of every node within its group (damping 0.85, dangling mass spread
    evenly), ``nodes(node, group)``, ``edges(src, dst)`` inside a group.

    Self-loops are dropped and repeated edges merged.  All groups are iterated
    together until no rank is further than ``tol`` from the exact solution.
    """
    e = edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    return _iterate_rank(spark, nodes, e, tol, max_iter)
