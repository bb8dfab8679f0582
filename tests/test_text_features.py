"""Vectors with options, phrases and search against plain Python over the same tokens."""

import collections
import math
import os

import pytest
from pyspark.sql import functions as F

from quire.operators import features, text
from quire.plans import jobs
from quire.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def words(spark, root):
    out = collections.defaultdict(list)
    for r in jobs.tokenize(spark, root).orderBy("doc_id", "pos").collect():
        out[r.doc_id].append(r.token)
    return out


def test_search(spark, root, words):
    mean = sum(map(len, words.values())) / len(words)
    df = collections.Counter(w for d in words.values() for w in set(d))
    got = collections.defaultdict(list)
    for r in jobs.search_documents(spark, root).orderBy("search", "rank").collect():
        got[r.search].append((r.doc_id, r.score))
    assert set(got) <= set(jobs.SEARCHES) and got
    for asked in jobs.SEARCHES:
        scores = {}
        for d, tokens in words.items():
            f = collections.Counter(tokens)
            parts = [math.log(1 + (len(words) - df[w] + 0.5) / (df[w] + 0.5)) * 2.2 * f[w] / (f[w] + 1.2 * (0.25 + 0.75 * len(tokens) / mean))
                     for w in set(asked.lower().split()) if f[w]]
            if parts:
                scores[d] = sum(parts)
        want = sorted(scores.items(), key=lambda x: (-round(x[1], 9), x[0]))[:10]
        assert [d for d, _ in got[asked]] == [d for d, _ in want]
        assert [s for _, s in got[asked]] == pytest.approx([s for _, s in want])


def test_phrases(spark, root, words):
    stop = {r.word for r in read_table(spark, root, "stop_words").collect()}
    n, r, c = (collections.Counter() for _ in range(3))
    for tokens in words.values():
        for a, b in zip(tokens, tokens[1:]):
            n[a, b] += 1
            r[a] += 1
            c[b] += 1
    t, scores = sum(n.values()), {}
    for (a, b), k in n.items():
        if k > r[a] * c[b] / t and min(len(a), len(b)) > 1 and not {a, b} & stop:
            cells = [(k, r[a] * c[b] / t), (r[a] - k, r[a] * (t - c[b]) / t), (c[b] - k, (t - r[a]) * c[b] / t), (t - r[a] - c[b] + k, (t - r[a]) * (t - c[b]) / t)]
            scores[a, b] = 2 * sum(o * math.log(o / e) for o, e in cells if o)
    got = jobs.corpus_phrases(spark, root).orderBy("rank").collect()
    assert [x.rank for x in got] == list(range(1, 101))
    assert [x.score for x in got] == pytest.approx(sorted(scores.values(), reverse=True)[:100], rel=1e-5)
    assert all(scores[x.first_word, x.second_word] == pytest.approx(x.score) and n[x.first_word, x.second_word] == x.n for x in got)


def test_normalized_vectors(spark, root):
    lemmas, n_docs = collections.defaultdict(collections.Counter), read_table(spark, root, "doc_texts").count()
    for r in jobs.preprocess_lemmas(spark, root).collect():
        if len(r.token) > 1:
            lemmas[r.doc_id][r.token] += 1
    df = collections.Counter(t for d in lemmas.values() for t in d)
    ids = {t: i for i, t in enumerate(sorted(df))}
    got = jobs.normalized_vectors(spark, root).collect()
    assert len(got) == sum(map(len, lemmas.values()))
    norm = {d: math.sqrt(sum((k * (math.log((1 + n_docs) / (1 + df[t])) + 1)) ** 2 for t, k in f.items())) for d, f in lemmas.items()}
    for r in got:
        assert (r.term_id, r["count"]) == (ids[r.term], lemmas[r.doc_id][r.term])
        assert r.tfidf == pytest.approx(r["count"] * (math.log((1 + n_docs) / (1 + df[r.term])) + 1) / norm[r.doc_id])


def test_vectors_accept_stop_words_and_a_stemmer(spark):
    docs = spark.createDataFrame([(1, "The runner runs. Runs!"), (2, "the")], "doc_id long, text string")
    stop = spark.createDataFrame([("the",)], "word string")
    counts = {(r.doc_id, r.term): r["count"] for r in features.count_vectors(docs, stop_words=stop, stemmer="porter").collect()}
    assert counts == {(1, "runner"): 1, (1, "run"): 2}
    assert features.tfidf_vectors(docs, stop_words=stop).groupBy("doc_id").agg(F.sum(F.col("tfidf") ** 2)).collect()[0][1] == pytest.approx(1)
    assert features.hash_vectors(docs, stop_words=stop).select("doc_id").distinct().count() == 1


def test_stop_words_have_no_size_limit(spark):
    docs = spark.createDataFrame([(1, "the form and the fee")], "doc_id long, text string")
    stop = spark.range(120_000).selectExpr("concat('w', id) as word").union(spark.createDataFrame([("the",), ("and",)], "word string"))
    assert [r.token for r in text.remove_stopwords(docs, stop).orderBy("pos").collect()] == ["form", "fee"]
    assert {r.term for r in features.top_terms_corpus(docs, stop).collect()} == {"form", "fee"}
