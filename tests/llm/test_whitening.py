"""Whitened vectors against a direct computation, and rows that can't be used."""
import math

import numpy as np

from quire.llm import whitening

SCHEMA = "id long, v array<float>, component string, n string"


def test_equals_direct_computation(spark):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(60, 20)) * np.linspace(0.1, 3, 20)).astype(np.float32)
    rows = [(i, v.tolist(), "?", "?") for i, v in enumerate(x)]
    rows += [rows[0]] * 200                                       # one vector holds most rows, but counts once
    rows += [(900, None, "?", "?"), (901, [1.0, None] * 10, "?", "?"), (902, [math.nan] * 20, "?", "?"), (903, [math.inf] + [0.0] * 19, "?", "?")]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), "id", "v").collect()

    grid = np.floor(64 * x.astype(float)) + 1_000_000
    fit = np.unique(grid, axis=0)
    n, centred = len(fit), grid - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    white = centred @ vectors[:, :16] / np.sqrt(values[:16])
    assert len(got) == 16 * 260 and {r.id for r in got} == set(range(60))
    for r in got:
        assert r.n == n
        assert math.isclose(abs(r.whitened), abs(white[r.id, r.component - 1]), abs_tol=1e-9)
        assert math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-9)
        exact = sum((n * int(a) - int(s)) ** 2 for a, s in zip(grid[r.id], fit.sum(axis=0)))
        assert int(r.deviation) == exact
        assert 0 <= r.identity_error < 1e-9
    signs = {(r.component, np.sign(r.whitened * white[r.id, r.component - 1])) for r in got if abs(r.whitened) > 1e-6}
    assert len(signs) == 16                                       # one sign a component, for all rows


def test_few_equal_and_mixed_vectors(spark):
    rows = [(1, [1.0, 2.0], "", ""), (1, [1.0, 2.0], "", ""), (None, [1.0, 2.0], "", ""), (2, [0.0, 0.0, 1.0], "", ""), (3, [0.0, 0.0, 3.0], "", ""), (4, [], "", "")]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA), "id", "v").collect()
    pairs = [r for r in got if r.id in (1, None)]
    assert len(pairs) == 6 and all(r.whitened == 0 and r.explained == 0 and r.n == 1 for r in pairs)
    assert sorted(abs(round(r.whitened, 9)) for r in got if r.id in (2, 3)) == [0, 0, 0, 0, 1, 1]
    assert whitening.whiten(spark.createDataFrame([], SCHEMA), "id", "v").collect() == []


def test_deviation_beyond_a_long(spark):
    rows = [(i, [sign * 2.0 ** 21] * 8, "", "") for i, sign in enumerate((1, -1))] + [(9, [2.0 ** 22] * 8, "", "")]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA), "id", "v", components=1).collect()
    assert [int(r.deviation) for r in got] == [8 * (2 * 2 ** 27) ** 2] * 2    # the huge entries of row 9 are left out
