"""Quality votes: accuracy on documents that never vote, the vote against all pairs, and odd rows."""
import numpy as np
import pyarrow as pa

from quire.llm import jobs, neighbour_votes
from quire.llm.neighbour_votes import DIRECTIONS, NEIGHBOURS, SHARPNESS, Voters


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    truth = jobs.read(spark, root, "labels").select("doc_id", "quality")
    rows = jobs.judge_quality(spark, root).join(truth, "doc_id").filter("held_out").collect()
    assert len(rows) > 50
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.95
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) >= 0.98


def test_vote_equals_all_pairs():
    rng = np.random.default_rng(8)
    unit = lambda n: (x := rng.normal(size=(n, DIRECTIONS)).astype(np.float32)) / np.linalg.norm(x, axis=1, keepdims=True)
    voters = Voters(np.eye(DIRECTIONS, dtype=np.float32), unit(300), rng.integers(0, 2, 300).astype(float), 0.5)
    texts = unit(2500)                                            # more than two blocks
    got = voters.vote(texts)
    for i in (0, 1023, 1024, 2499):
        near = sorted(((float(texts[i] @ v), y) for v, y in zip(voters.vectors, voters.labels)), reverse=True)[:NEIGHBOURS]
        weights = [max(c, 0) ** SHARPNESS for c, _ in near]
        assert abs(got[i] - sum(w * y for w, (_, y) in zip(weights, near)) / sum(weights)) < 1e-3


def test_odd_rows(spark):
    # Made-up texts: calm sentences are good, shouting is bad.
    good = [f"the {a} and the {b} went to the river" for a in ("cat", "dog", "hen") for b in ("fox", "owl", "ant")]
    texts = [*good, *(t.upper().replace(" ", "!! ") for t in good), None, "", "  ", "x", "é", "the hen went to the owl " * 50_000]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)] + [(3, texts[3], 0.0), (None, good[0], 0.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, i < 9) for i in range(18)] + [(2, None), (None, True), (99, True)], "doc_id long, label boolean")
    voters = neighbour_votes.fit(docs, labels)
    assert len(voters.labels) == 19
    out = neighbour_votes.score(docs, voters, ["doc_id"]).collect()
    scores = {r.doc_id: r.score for r in out}
    assert len(out) == len(texts) + 2 and all(0 <= s <= 1 for s in scores.values())
    assert min(scores[i] for i in range(9)) > 0.9 and max(scores[i] for i in range(9, 18)) < 0.1
    assert scores[18] == scores[19] == scores[20] == voters.usual
    assert scores[23] > 0.5 and scores[None] == scores[0]
    assert len(neighbour_votes.fit(docs, labels, max_labelled=5).labels) == 5
    nothing = neighbour_votes.fit(docs.filter("false"), labels.filter("false"))
    assert {r.score for r in neighbour_votes.score(docs, nothing, ["doc_id"]).collect()} == {0.5}
    assert neighbour_votes.score(docs.filter("false"), voters, ["doc_id"]).count() == 0


def test_whole_texts_count():
    calm, loud = "the cat went to the river. " * 60_000, "THE!! CAT!! " * 60_000
    one, other = (next(neighbour_votes.term_vectors(pa.array([t]))) for t in (calm, calm + loud))
    assert np.abs(one - other).max() > 0.05
