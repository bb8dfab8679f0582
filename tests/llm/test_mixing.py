"""Source mixing: targets, the flow against brute force, and the words taken."""
import itertools
import random
import time

import pytest
from pyspark.sql import functions as F

from quire.llm import mixing as M


def test_quotas():
    assert M.quotas({"a": 100, "b": 100, "c": 100}, 450) == pytest.approx({"a": 200, "b": 500 / 3, "c": 250 / 3})
    assert M.quotas({"a": 10, "b": 10}, 30) == pytest.approx({"a": 20, "b": 10})
    assert sum(M.quotas({"a": 1, "b": 500, "c": 30, "d": 2}, 799.5).values()) == pytest.approx(799.5)
    assert M.quotas({}, 0) == {} and M.quotas({"a": 0}, 0) == {"a": 0}


def test_flow_is_largest_and_cheapest():
    rng = random.Random(1)
    for _ in range(200):
        sources = "abc"[:rng.randrange(1, 4)]
        patterns = {p: rng.randrange(1, 4) for p in [c for n in (1, 2, 3) for c in itertools.combinations(sources, n)] if rng.random() < 0.6}
        wanted = {s: rng.randrange(0, 6) for s in sources}
        got = M.route(patterns, wanted, 2)
        best = None
        for taken in itertools.product(*(range(2 * n + 1) for n in patterns.values())):
            amount = dict(zip(patterns, taken))
            # Hall's condition: patterns within any set of sources must fit into those sources' quotas.
            fits = all(sum(a for p, a in amount.items() if any(s in part for s in p) and set(p) <= set(part)) <= sum(wanted[s] for s in part)
                       for n in range(1, len(sources) + 1) for part in itertools.combinations(sources, n))
            if fits:
                cost = sum(max(a - patterns[p], 0) for p, a in amount.items())
                best = max(best or (-1, 0), (sum(taken), -cost))
        assert (sum(got.values()), -sum(max(a - patterns[p], 0) for p, a in got.items())) == (best or (0, 0))


def test_many_separate_sources_are_routed_at_once():
    patterns = {(f"s{i}",): i % 7 + 1 for i in range(100_000)}
    start = time.monotonic()
    taken = M.route(patterns, {s: i % 11 for i, (s,) in enumerate(patterns)}, 2)
    assert time.monotonic() - start < 20
    assert all(taken[p] == min(i % 11, 2 * n) for i, (p, n) in enumerate(patterns.items()))


def mixed(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string, size string, sources array<string>")
    return M.mix_sources(frame, F.col("sources")).collect()


def test_words_taken_meet_the_targets(spark):
    rng = random.Random(2)
    # Made-up documents: one hot source, some in two sources, one without a source, and odd texts.
    rows = [(i, "w " * rng.randrange(0, 90), "x", rng.choice([["hot"], ["hot"], ["b"], ["c", "b"], ["d"]])) for i in range(3000)]
    rows += [(5000, None, "x", ["b"]), (5001, "a b", "x", None), (5001, "a b", "x", [None]), (5002, "é\x0bé", "x", ["b", "b"])]
    out = mixed(spark, rows)
    assert len(out) == len(rows)
    taken, size, wanted = {}, {}, {}
    for r in out:
        assert 0 <= r.taken <= 2 * r["size"] and r["size"] == len((r.row.text or "").split())
        key = tuple(s.name for s in r.sources)
        taken[key], size[key] = taken.get(key, 0) + r.taken, size.get(key, 0) + r["size"]
        wanted |= {s.name: s.target for s in r.sources}
    assert taken[()] == 0
    assert taken["b",] + taken["b", "c"] == pytest.approx(min(wanted["b"] + wanted["c"], 2 * (size["b",] + size["b", "c"])), abs=2)
    for s in ("hot", "d"):
        assert taken[s,] == pytest.approx(wanted[s], abs=1)
    again = mixed(spark, random.Random(3).sample(rows, len(rows)))
    assert sorted((r.row.doc_id, r.taken) for r in out) == sorted((r.row.doc_id, r.taken) for r in again)


def test_repeated_rows_and_empty_table(spark):
    out = mixed(spark, [(1, "a b c d", "x", ["s"])] * 5 + [(None, "a b", "x", ["t"])] * 3)
    assert all(r.taken <= 2 * r["size"] for r in out)
    assert mixed(spark, []) == []
