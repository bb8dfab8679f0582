import math

from quire.operators import features


def _docs(spark):
    # Made-up corpus with hand-computed weights.
    return spark.createDataFrame([(1, "tax form form"), (2, "tax guide"), (3, "a guide"), (4, None)],
                                 "doc_id long, text string")


def test_tfidf_known_answers(spark):
    got = {(r.doc_id, r.term): r.tfidf for r in features.tfidf_vectors(_docs(spark)).collect()}
    n = 4
    idf = {t: math.log((1 + n) / (1 + df)) + 1 for t, df in {"form": 1, "tax": 2, "guide": 2}.items()}
    w1 = {"form": 2 * idf["form"], "tax": idf["tax"]}
    norm = math.sqrt(sum(v * v for v in w1.values()))
    assert math.isclose(got[(1, "form")], w1["form"] / norm)
    assert math.isclose(got[(1, "tax")], w1["tax"] / norm)
    assert math.isclose(got[(3, "guide")], 1.0)
    for d in (1, 2, 3):
        assert math.isclose(sum(v * v for (k, _), v in got.items() if k == d), 1.0)


def test_tfidf_compat_known_answers(spark):
    docs = spark.createDataFrame([(1, "tax form form"), (2, "tax guide"), (3, "a guide")], "doc_id long, text string")
    got = {(r.doc_id, r.term): round(r.tfidf, 6) for r in features.tfidf_vectors_compat(docs).collect()}
    assert got == {(1, "form"): 0.894427, (1, "tax"): 0.447214, (2, "guide"): 0.707107,
                   (2, "tax"): 0.707107, (3, "guide"): 1.0}


def test_vocabulary_ids_follow_code_points(spark):
    docs = spark.createDataFrame([(1, "zeta Élan alpha beta"), (2, "alpha gamma")], "doc_id long, text string")
    vocab = {r.term: r.term_id for r in features.fit_vocabulary(docs).collect()}
    assert [t for t, _ in sorted(vocab.items(), key=lambda kv: kv[1])] == sorted(vocab)
    assert sorted(vocab.values()) == list(range(len(vocab)))


def test_hash_vectors_are_unit_norm(spark):
    rows = features.hash_vectors(_docs(spark)).collect()
    for d in (1, 2, 3):
        assert math.isclose(sum(r.value ** 2 for r in rows if r.doc_id == d), 1.0)
    assert all(0 <= r.bucket < features.HASH_FEATURES for r in rows)


def test_term_matrix_tokenises_each_text_once(spark):
    from quire.operators.features import term_matrix
    docs = spark.createDataFrame([(1, "Fee, form; fee"), (2, None), (3, "")], "doc_id long, text string").repartition(2)
    matrix = term_matrix(docs, ["form", "fee", "tax"])
    assert sorted(tuple(r) for r in matrix.collect()) == [(1, 1, 2, 0), (2, 0, 0, 0), (3, 0, 0, 0)]
    assert matrix._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all(") == 1


def test_terms_are_counted_within_rows(spark):
    docs = spark.createDataFrame([(1, "the form the Form"), (1, "form x"), (2, None), (3, ""), (None, "no no")], "doc_id long, text string")
    counts = features.doc_terms(docs)
    assert {(r.doc_id, r.term): r["count"] for r in counts.collect()} == {(1, "the"): 2, (1, "form"): 3, (None, "no"): 2}
    # Printed from the result to the input: nothing is grouped in the tasks that read texts.
    reading = counts._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]
    assert "Generate" in reading and "Aggregate" not in reading
