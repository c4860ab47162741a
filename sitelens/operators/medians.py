"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def exact_medians(counts: DataFrame, key: Sequence[str], value: str, copies: str,
                  bucket_width: int) -> DataFrame:
    """The middle value of each group, as ``key`` and ``median``.

    ``counts`` has one row per key and distinct whole-number ``value`` with its
    number of ``copies``; null values are left out.  With an even number of
    values the median is the mean of the two middle ones.

    Values are first counted in buckets of ``bucket_width``; only the buckets
    that hold a middle value are then put in order, so no task sorts a group.
    """
    key = list(key)
    known = counts.filter(F.col(value).isNotNull()).select(
        *key, F.col(value).alias("__v"), F.col(copies).alias("__n"),
        F.floor(F.col(value) / bucket_width).alias("__b"))
    by_key = Window.partitionBy(*key)
    middle = (
        known.groupBy(*key, "__b").agg(F.sum("__n").alias("__n"))
        .select(*key, "__b", "__n", F.sum("__n").over(by_key).alias("__all"),
                F.sum("__n").over(by_key.orderBy("__b")).alias("__end"))
        .withColumns({"__low": F.expr("(__all + 1) div 2"), "__high": F.expr("__all div 2 + 1")})
        .filter("__end >= __low and __end - __n < __high")
        .select(*(F.col(k).alias(f"__k{i}") for i, k in enumerate(key)), F.col("__b").alias("__mb"),
                (F.col("__end") - F.col("__n")).alias("__before"), "__low", "__high"))
    same = F.col("__b") == F.col("__mb")
    for i, k in enumerate(key):
        same = same & F.col(k).eqNullSafe(F.col(f"__k{i}"))
    in_order = Window.partitionBy(*key, "__b").orderBy("__v")
    ranked = (known.join(middle, same)
              .withColumn("__end", F.col("__before") + F.sum("__n").over(in_order)))
    # a value takes the ranks after __end - __n, up to __end
    hits = sum(F.expr(f"int({rank} > __end - __n and {rank} <= __end)") for rank in ("__low", "__high"))
    return ranked.groupBy(*key).agg((F.sum(F.col("__v") * hits) / 2).alias("median"))
