"""Near-duplicate groups against brute force over all pairs."""
import random
import re

import numpy as np
import pytest

from quire.llm import jobs, near_duplicates as N
from quire.llm.components import connected_components


def shingles(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(rows):
    """component of each (doc_id, text), comparing every pair of different sets that share a shingle."""
    sets = {i: frozenset(shingles(t)) for i, t in rows}
    first, home = {}, {}
    for i in sorted(sets):
        home[i] = first.setdefault(sets[i], i) if sets[i] else i
    nodes = sorted(i for i in sets if home[i] == i and sets[i])

    def root(i):
        while home[i] != i:
            i = home[i]
        return i

    lists = {}
    for i in nodes:
        near = {j for s in sets[i] for j in lists.get(s, ())}
        for j in near:
            common = len(sets[i] & sets[j])
            if 100 * common >= 85 * (len(sets[i]) + len(sets[j]) - common) and root(i) != root(j):
                a, b = sorted((root(i), root(j)))
                home[b] = a
        for s in sets[i]:
            lists.setdefault(s, []).append(i)
    return {i: (len(sets[i]), root(i)) for i in sets}


def check(result, rows):
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in result.collect()}
    want = brute_force(rows)
    assert out == want
    return want


def near_copies(rng, count, size, edits):
    """Made-up copies of one text, each with a few words replaced."""
    base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
    for _ in range(count):
        words = list(base)
        for _ in range(rng.randrange(edits)):
            words[rng.randrange(size)] = f"x{rng.randrange(10**6)}"
        yield " ".join(words)


def test_shared_tables(spark, data_dir):
    docs = jobs.read(spark, f"{data_dir}/sf0.01", "documents")
    want = check(N.near_duplicates(docs), [(r.doc_id, r.text) for r in docs.collect()])
    assert len({c for _, c in want.values()}) < len(want)


@pytest.mark.parametrize("block", [1024, 40])
def test_large_groups_in_blocks(spark, monkeypatch, block):
    rng = random.Random(block)
    monkeypatch.setattr(N, "BLOCK_ROWS", block)
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [*near_copies(rng, 300, 120, 9), *near_copies(rng, 60, 30, 3),
             *(f"{passage} " + " ".join(f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(5, 90))) for _ in range(200)),
             *["same words in each of these"] * 90, "Same  WORDS in each of\tthese", None, "", " \n", "a", "a", "A", "b a", "x y z v", "É x y z v", "é x y z v"]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, keys string, n int")
    check(N.near_duplicates(frame), rows)


def test_odd_rows(spark):
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (9, None)]
    out = N.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id or -1, r.kept) for r in out) == [(-1, 2, -1, True), (4, 2, 4, True), (4, 2, 4, True), (9, 0, 9, True)]
    assert N.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components(spark):
    rng = np.random.default_rng(4)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 400, (260, 2))] + [(i, i + 1) for i in range(1000, 1200)] + [(7, 7), (None, 3)]
    home = {}

    def root(i):
        while home.setdefault(i, i) != i:
            i = home[i]
        return i
    for a, b in pairs:
        if a is not None and a != b:
            a, b = sorted((root(a), root(b)))
            home[b] = a
    out = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert out == {i: root(i) for i in home}
