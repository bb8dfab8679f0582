import itertools
import random

from quire.operators.similarity import candidates, similar_pairs, token_sets


def test_banded_minhash_matches_brute_force(spark):
    rng = random.Random(5)
    vocab = [f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}" for i in range(400)]
    base = [rng.sample(vocab, 40) for _ in range(30)]
    docs, did = [], 0
    for words in base:
        docs.append((did, " ".join(words))); did += 1
        near = words[:-3] + rng.sample(vocab, 3)        # made-up near copy
        docs.append((did, " ".join(near))); did += 1
    docs.append((did, "too short text")); did += 1
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {(r.doc_a, r.doc_b): r.jaccard for r in similar_pairs(df).collect()}
    sets = {d: set(t.split()) for d, t in docs if len(set(t.split())) >= 5}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.85:
            assert (a, b) in got
        if (a, b) in got:
            assert abs(got[(a, b)] - j) < 1e-12 and j >= 0.7


def test_documents_that_meet_by_chance_are_dropped_before_their_sets_travel(spark):
    rng = random.Random(3)
    common = [f"c{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)]
    rare = [a + b + c + "x" for a, b, c in itertools.product("bdfghjklmn", repeat=3)]
    docs = [(d, " ".join(common + rng.sample(rare, 60))) for d in range(60)]           # made-up words; half of each text is shared
    docs.append((60, docs[0][1] + " alone"))
    sets = token_sets(spark.createDataFrame(docs, "doc_id long, text string"))
    # Single-row bands let every pair meet somewhere.
    assert [tuple(r) for r in candidates(sets, 0.7, 5, bands=30, rows=1).collect()] == [(0, 60)]
