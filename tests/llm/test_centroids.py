"""Clusters against a plain implementation of the same rounds; the tree against all distances."""
import hashlib
import math

import numpy as np

from quire.llm.centroids import VantageTree, cluster_vectors

SCHEMA = "id long, v array<float>, cluster string, distance string"


def brute_nearest(x, centroids):
    distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def test_tree_finds_the_nearest_and_the_smaller_number_on_ties():
    rng = np.random.default_rng(4)
    for spread, count in ((2, 90), (3, 40), (400, 200), (1, 30), (5, 1)):
        centroids = rng.integers(-spread, spread + 1, (count, 3))          # many equal distances and equal centroids
        x = rng.integers(-spread, spread + 1, (500, 3))
        got, want = VantageTree(centroids).nearest(x), brute_nearest(x, centroids)
        assert (got[0] == want[0]).all() and (got[1] == want[1]).all()


def test_equals_plain_rounds(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 4)).astype(np.float32)
    rows = [(i, v.tolist(), "?", "?") for i, v in enumerate(x)] + [(7, x[7].tolist(), "?", "?")] * 150
    odd = [(500, None, "", ""), (501, [1.0] * 3, "", ""), (502, [1.0, None, 1.0, 1.0], "", ""), (503, [math.nan] * 4, "", ""), (504, [math.inf] * 4, "", "")]
    got = cluster_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(6), "id", "v", dimensions=4, clusters=9).collect()

    keys, grid = np.array([r[0] for r in rows]), np.floor(64 * np.array([r[1] for r in rows])).astype(int)
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"1:{keys[i]}".encode()).hexdigest())
    centroids = grid[order[:9]]
    for _ in range(3):
        cluster, _ = brute_nearest(grid, centroids)
        centroids = np.array([[int(s) // int((cluster == c).sum()) for s in grid[cluster == c].sum(axis=0)] if (cluster == c).any() else centroids[c] for c in range(9)])
    cluster, distance = brute_nearest(grid, centroids)
    want = {int(k): (int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
            for k, c, d in zip(keys, cluster, distance)}
    assert len(got) == len(rows)
    assert {r.id: tuple(r)[1:] for r in got} == want


def test_few_and_no_vectors(spark):
    rows = [(1, [1.0], "", ""), (None, [1.0], "", ""), (1, [5.0], "", "")]
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA), "id", "v", dimensions=1).collect()
    assert len(got) == 3 and all(r.distance == 0 and r.inertia == 0 for r in got)
    assert cluster_vectors(spark.createDataFrame([], SCHEMA), "id", "v", dimensions=1).collect() == []
