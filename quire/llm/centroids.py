"""Centroid clustering of vectors, with a tree over the centroids to find each vector's nearest.

Each round hangs the centroids in a vantage-point tree and sends it to the
tasks.  A vector visits the most promising part of the tree first and leaves
out parts that can't hold a centroid as near as the best one so far.  The
distances that decide are whole numbers, so ties are real ties and every run
gives the same clusters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.vectors import on_grid, usable
from quire.session import saved, ship_package

LEAF = 4


def _squared(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    apart = x - centre
    return np.einsum("ij,ij->i", apart, apart)


@dataclass
class VantageTree:
    """``nodes``: (centroid, radius within which the near child lies, distance from which the far one does, near, far), or a leaf's centroids."""

    centroids: np.ndarray
    nodes: list = field(default_factory=list)

    def __post_init__(self) -> None:
        self._grow(np.arange(len(self.centroids)))

    def _grow(self, members: np.ndarray) -> int:
        at = len(self.nodes)
        self.nodes.append(members)
        if len(members) > LEAF:
            # The member farthest from the middle splits the others best.
            middle = self.centroids[members].mean(axis=0)
            vantage = members[np.argmax(((self.centroids[members] - middle) ** 2).sum(axis=1))]
            others = members[members != vantage]
            apart = np.sqrt(_squared(self.centroids[others], self.centroids[vantage]))
            near = apart <= np.median(apart)
            if not near.all():
                self.nodes[at] = (vantage, apart[near].max(), apart[~near].min(), self._grow(others[near]), self._grow(others[~near]))
        return at

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(centroid, squared distance) for each row of ``x``; the smaller centroid wins a tie."""
        best, distance = np.full(len(x), len(self.centroids)), np.full(len(x), np.iinfo(np.int64).max)
        bound = np.full((len(x), len(self.nodes)), np.inf)    # least distance to what an open node may hold
        bound[:, 0] = 0
        going = np.arange(len(x))

        def look(rows: np.ndarray, centroid: int) -> np.ndarray:
            found = _squared(x[rows], self.centroids[centroid])
            better = (found < distance[rows]) | (found == distance[rows]) & (centroid < best[rows])
            best[rows[better]], distance[rows[better]] = centroid, found[better]
            return np.sqrt(found)

        while len(going):
            node = np.argmin(bound[going], axis=1)
            low = bound[going, node]
            # Inclusive, with room for rounding: a node that may hold an equal distance is still visited.
            open_ = low <= np.sqrt(distance[going]) * (1 + 1e-12) + 1e-6
            going, node, low = going[open_], node[open_], low[open_]
            bound[going, node] = np.inf
            for i in np.unique(node):
                rows, least = going[node == i], low[node == i]
                if isinstance(self.nodes[i], tuple):
                    vantage, radius, beyond, near, far = self.nodes[i]
                    away = look(rows, vantage)
                    bound[rows, near] = np.maximum(least, away - radius)
                    bound[rows, far] = np.maximum(least, beyond - away)
                else:
                    for centroid in self.nodes[i]:
                        look(rows, centroid)
            going = going[np.isfinite(bound[going]).any(axis=1)]
        return best, distance


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: each the floor of its vectors' mean, or as it was without vectors."""
    shared = rows.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        sums, counts = np.zeros_like(tree.centroids), np.zeros(len(tree.centroids), np.int64)
        for batch in batches:
            for _, x in on_grid(batch.column(1)):
                cluster, _ = tree.nearest(x)
                order = np.argsort(cluster, kind="stable")
                found, first = np.unique(cluster[order], return_index=True)
                sums[found] += np.add.reduceat(x[order], first, axis=0)
                counts += np.bincount(cluster, minlength=len(counts))
        held = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(held, pa.int32()), pa.array(counts[held]), pa.array(list(sums[held]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = rows.mapInArrow(add, "cluster int, n long, sums array<long>")
    moved = centroids.copy()
    for row in parts.select("cluster", "n", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total")).collect():
        moved[row.cluster, row.pos] = row.total // row.n
    return moved


def cluster_vectors(vectors: DataFrame, key: str, vector: str, dimensions: int, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """The cluster of every usable vector with ``dimensions`` entries.

    Columns: ``key``; cluster; distance (squared, on the grid, to the cluster's
    centroid); cluster_inertia and inertia (distances summed over the cluster
    and over all); centroid_sha256 (of the centroid's components, joined by commas).

    The first centroids are the ``clusters`` vectors whose seeded key hashes
    are smallest.  Each round takes every vector to its nearest centroid, the
    smaller number on ties, and moves the centroids; one without vectors stays.

    Null vectors, other lengths and vectors with null, non-finite or huge
    entries give no row.  Repeated rows each count and give a row.  Null keys
    are kept, and start a cluster only if other keys run out.  Fewer vectors
    than clusters give as many clusters as vectors.  Other columns are ignored,
    whatever their names; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = (vectors.filter(usable(F.col(vector)) & (F.size(vector) == dimensions))
            .select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector")))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = rows.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).select("vector").toArrow().column("vector")
    centroids = next((x for _, x in on_grid(first)), np.zeros((0, dimensions), np.int64))
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(rows, centroids)
    shared = spark.sparkContext.broadcast(VantageTree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in on_grid(batch.column(1)):
                cluster, distance = shared.value.nearest(x)
                yield pa.record_batch([batch.column(0).take(pa.array(at)), pa.array(cluster, pa.int32()), pa.array(distance)], ["key", "cluster", "distance"])

    assigned = saved(rows.mapInArrow(assign, rows.select("key").schema.add("cluster", "integer").add("distance", "long")), "clusters")
    sums = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame([(c, s, sum(sums.values()), digest[c]) for c, s in sums.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(facts), "cluster")
            .select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
