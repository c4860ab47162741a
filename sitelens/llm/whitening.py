"""Whiten embeddings: project them on their principal components, each with variance one.

Entries become whole steps of a fixed size first.  Counts and sums of them are
exact, so the mean doesn't depend on how Spark splits the rows, and equal
vectors meet in one row of the fit.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.sources.tables import read_table

from .common import written
from .spectrum import leading_eigenpairs

COMPONENTS = 16
STEPS = 64  # a unit of an entry
ZERO = 1_000_000  # where an entry of zero lies
LARGEST = 1e15  # larger entries would leave the range of a long
#: A component with a smaller share of the variance counts as having none.
LEAST_SHARE = 1e-11


@dataclass
class Whitening:
    """What to subtract from a vector, and the scaled components to project it on."""

    vectors: int
    sums: list[int]
    axes: np.ndarray  # a column for each component: its unit vector over its deviation
    explained: np.ndarray
    identity_error: float


def _usable(vector: Column) -> Column:
    entries = F.forall(vector, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return vector.isNotNull() & (F.size(vector) > 0) & entries


def _in_steps(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + ZERO)


def _from_mean(steps: pa.Array, vectors: int, sums: list[int]) -> np.ndarray:
    """vectors * x - sums of each row: its distance from the mean, as exact whole numbers."""
    x = steps.flatten().to_numpy().reshape(len(steps), len(sums))
    fits = vectors * int(abs(x).max(initial=0)) + max(map(abs, sums)) < 2**63
    kind = np.int64 if fits else object
    return vectors * x.astype(kind) - np.array(sums, kind)


def _squares(rows: np.ndarray) -> list[int | None]:
    """Sum of squares of each row; None if a long can't hold it."""
    if rows.shape[1] * int(abs(rows).max(initial=0)) ** 2 >= 2**63:
        rows = rows.astype(object)
    return [s if s < 2**63 else None for s in (rows * rows).sum(axis=1).tolist()]


def _products(fit: DataFrame, vectors: int, sums: list[int],
              projected: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Covariance of the fit's vectors, each centred and then ``projected`` to ``width`` numbers."""
    def run(batches):
        total = np.zeros((width, width))
        for batch in batches:
            rows = projected(_from_mean(batch["x"], vectors, sums).astype(float) / vectors)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width**2)), pa.array(total.ravel())],
                                         ["cell", "product"])

    sums_of_cells = (fit.select("x").mapInArrow(run, "cell long, product double")
                     .groupBy("cell").agg(F.sum("product").alias("product")).toArrow())
    result = np.zeros(width**2)
    result[sums_of_cells["cell"].to_numpy()] = sums_of_cells["product"].to_numpy()
    return result.reshape(width, width) / vectors


def fit_whitening(vectors: DataFrame, column: str = "embedding",
                  components: int = COMPONENTS) -> Whitening | None:
    """Fit on each distinct vector once, so that copies don't bend the components.

    Null and empty vectors and those with null, non-finite or huge entries
    don't count; of vectors of different lengths, only the most frequent length
    does.  None without any vector.  Components without variance are left out.
    """
    whole = vectors.filter(_usable(F.col(column))).select(_in_steps(F.col(column)).alias("x"))
    fit = written(whole.distinct(), "distinct-vectors")
    places = (fit.select(F.size("x").alias("length"), F.posexplode("x").alias("place", "step"))
              .groupBy("length", "place").agg(F.count(F.lit(1)).alias("n"), F.sum("step").alias("sum"))
              .orderBy(F.desc("n"), F.desc("length"), "place").collect())
    if not places:
        return None
    length, n = places[0].length, places[0].n
    sums = [p.sum for p in places[:length]]
    fit = fit.filter(F.size("x") == length)
    covariance = _products(fit, n, sums, lambda rows: rows, length)
    trace = float(covariance.trace())
    values, units = leading_eigenpairs(covariance, components, LEAST_SHARE * trace)
    axes = units / np.sqrt(values)
    white = _products(fit, n, sums, lambda rows: rows @ axes, len(values)) if len(values) else np.eye(0)
    error = float(abs(white - np.eye(len(values))).max(initial=0))
    return Whitening(n, sums, axes, values / (trace or 1), error)


def whiten(vectors: DataFrame, fitted: Whitening | None, column: str = "embedding") -> DataFrame:
    """``vectors`` with ``whitened``, a number for each component, and ``deviation``.

    deviation is the sum of squares of n * x - sums, where x is the vector in
    steps and n and sums are those of the fit; null if a long can't hold it.
    Vectors that the fit doesn't count are left out; repeated rows stay.
    Columns of these names are replaced.
    """
    vectors = vectors.drop("whitened", "deviation")
    schema = T.StructType([*vectors.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType())),
                           T.StructField("deviation", T.LongType())])
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)
    n, sums, axes = fitted.vectors, fitted.sums, fitted.axes

    def run(batches):
        for batch in batches:
            rows = _from_mean(batch["whitened"], n, sums)
            white = rows.astype(float) / n @ axes
            ends = np.arange(len(white) + 1, dtype=np.int32) * axes.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.ListArray.from_arrays(ends, white.ravel()),
                 pa.array(_squares(rows), pa.int64())], schema.names)

    usable = vectors.filter(_usable(F.col(column)) & (F.size(column) == len(sums)))
    return usable.withColumn("whitened", _in_steps(F.col(column))).mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row for each embedding and component, with the share of variance that the component
    explains and how far the whitened vectors' covariance is from the identity."""
    embeddings = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    fitted = fit_whitening(embeddings)
    shares = F.array(*[F.lit(float(s)) for s in fitted.explained]) if fitted else F.array().cast("array<double>")
    return whiten(embeddings, fitted).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"),
        F.lit(fitted.vectors if fitted else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(fitted.identity_error if fitted else 0.0).alias("identity_error"))
