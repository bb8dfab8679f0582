"""Whitening of embeddings: principal components of equal variance, without correlation.

Vectors are taken to whole numbers (see :mod:`quire.llm.vectors`).  Spark sums
them and then their products about the mean; only that covariance matrix, as
wide as a vector, is decomposed on the driver.  Copies of a vector count once
in all statistics, so a vector that is repeated a million times doesn't bend them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm import matrix_sums
from quire.llm.eigenvectors import eigenvectors
from quire.llm.vectors import on_grid, usable
from quire.session import saved, ship_package

#: Added to every grid entry, as the sums are published for entries that are never negative.
OFFSET = 1_000_000
COMPONENTS = 16


@dataclass(frozen=True)
class Whitening:
    """What ``n`` distinct vectors of one length gave: their sums, and unit vectors with their variances, largest first."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _grid_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, x in on_grid(batch.column(0)):
            yield pa.record_batch([pa.array(list(np.unique(x, axis=0) + OFFSET), pa.list_(pa.int64()))], ["x"])


def _decompose(n: int, sums: np.ndarray, scatter: np.ndarray, components: int) -> Whitening:
    covariance = scatter / n
    values, vectors = eigenvectors(covariance)
    values, vectors = values[:components], vectors[:, :components]
    # Fewer vectors than dimensions leave components whose variance is nothing but rounding.
    varied = values > len(covariance) * 1e-14 * max(values.max(initial=0), 0)
    white = vectors[:, varied] / np.sqrt(values[varied])
    error = np.abs(white.T @ covariance @ white - np.eye(white.shape[1])).max(initial=0)
    total = np.trace(covariance)
    return Whitening(n, sums, vectors, np.where(varied, values, 0), np.where(varied, values, 0) / (total or 1), float(error))


def fit(vectors: DataFrame, vector: str, components: int = COMPONENTS) -> dict[int, Whitening]:
    """The whitening of each vector length found in the column ``vector``."""
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.filter(usable(F.col(vector))).select(F.col(vector).cast("array<double>"))
    distinct = saved(rows.mapInArrow(_grid_vectors, "x array<long>").distinct(), "whitening")
    sums: dict[int, np.ndarray] = {}
    counts: dict[int, int] = {}
    for row in (distinct.select(F.size("x").alias("size"), F.posexplode("x")).groupBy("size", "pos")
                .agg(F.count("*").alias("n"), F.sum("col").alias("total")).collect()):
        sums.setdefault(row["size"], np.zeros(row["size"], np.int64))[row.pos] = row.total
        counts[row["size"]] = row.n
    means = spark.sparkContext.broadcast({size: s / counts[size] for size, s in sums.items()})

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = np.diff(batch.column(0).offsets)
            for size in set(sizes[sizes > 0].tolist()):
                part = batch.filter(pa.array(sizes == size)).column(0)
                about = part.flatten().to_numpy().reshape(len(part), size) - means.value[size]
                totals[size] = totals.get(size, 0) + about.T @ about
        yield from (matrix_sums.as_lines(size, total) for size, total in totals.items())

    scatters = matrix_sums.summed(distinct.mapInArrow(products, matrix_sums.SCHEMA))
    return {size: _decompose(counts[size], sums[size], scatter, components) for size, scatter in scatters.items()}


def _squares(x: np.ndarray) -> pa.Array:
    """The exact sum of squares of each row, however large."""
    if np.square(np.abs(x).max(initial=0), dtype=np.float64) * x.shape[1] >= 2 ** 62:
        x = x.astype(object)
    return pa.array((x * x).sum(axis=1).tolist(), pa.decimal128(38, 0))


def whiten(vectors: DataFrame, key: str, vector: str, components: int = COMPONENTS) -> DataFrame:
    """Each usable vector's value on every component, in a row of its own.

    Columns: ``key``; component (from 1, by falling variance); n (distinct
    vectors behind the statistics); deviation (n² times the squared distance
    from the mean, exact); whitened; explained (share of all variance);
    identity_error (how far the whitened covariance is from the identity).

    Null vectors and vectors with null, non-finite or huge entries give no
    rows.  Repeated rows and keys each give their rows, and a null key stays.
    Vectors of different lengths are whitened apart, each length among its
    own.  A component without variance (all vectors alike, or fewer vectors
    than dimensions) has whitened 0.  Other columns are ignored, whatever
    their names; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    shared = spark.sparkContext.broadcast(fit(vectors, vector, components))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in on_grid(batch.column(1)):
                if not x.shape[1]:
                    continue
                w = shared.value[x.shape[1]]
                from_mean = w.n * (x + OFFSET) - w.sums
                scale = np.sqrt(np.where(w.variances > 0, w.variances, np.inf))
                white = (from_mean / w.n) @ w.components / scale
                size, width = white.shape
                row = np.repeat(np.arange(size), width)
                yield pa.record_batch([
                    batch.column(0).take(pa.array(at[row])), pa.array(np.tile(np.arange(1, width + 1), size), pa.int32()),
                    pa.array(np.full(len(row), w.n)), _squares(from_mean).take(pa.array(row)), pa.array(white.ravel()),
                    pa.array(np.tile(w.explained, size)), pa.array(np.full(len(row), w.identity_error))], names)

    rows = vectors.filter(usable(F.col(vector))).select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    schema = (rows.select("key").schema.add("component", "integer").add("n", "long").add("deviation", "decimal(38,0)")
              .add("whitened", "double").add("explained", "double").add("identity_error", "double"))
    names = schema.names
    return rows.mapInArrow(project, schema).withColumnRenamed("key", key)
