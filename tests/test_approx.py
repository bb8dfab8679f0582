"""Approximate answers stay within their stated bounds of the exact ones."""

import os

from pyspark.sql import functions as F

from quire.functions import text as T
from quire.functions import urls
from quire.operators import features, links, pdf
from quire.sources.tables import read_table


def test_distinct_terms_per_source_within_bounds(spark, data_dir):
    docs = read_table(spark, os.path.join(data_dir, "sf0.1"), "doc_texts")
    est = {r.source: r.n_terms_est for r in features.approx_distinct_terms(docs).collect()}
    toks = docs.select("source", F.explode(F.filter(T.tokenize("text"), lambda t: F.length(t) >= 2)).alias("t"))
    exact = {r.source: r.n for r in toks.groupBy("source").agg(F.countDistinct("t").alias("n")).collect()}
    assert set(est) == set(exact)
    errs = sorted(abs(est[s] - exact[s]) / exact[s] for s in exact)
    assert errs[-1] <= 0.10 and errs[int(0.95 * (len(errs) - 1))] <= 0.05


def test_distinct_urls_per_host_within_bounds(spark, data_dir):
    q = read_table(spark, os.path.join(data_dir, "sf0.1"), "link_queue")
    est = {r.host: r.n_urls_est for r in links.approx_distinct_urls_per_host(q).collect()}
    exact = {r.host: r.n_urls for r in links.links_per_host(q).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[h] - exact[h]) <= 0.05 * exact[h] + 1e-9 for h in exact)


def test_frequent_terms_bounds(spark, data_dir):
    docs = read_table(spark, os.path.join(data_dir, "sf0.01"), "doc_texts")
    got = {r.term: r.cf_est for r in features.approx_top_terms(docs).collect()}
    toks = docs.select(F.explode(T.tokenize("text")).alias("t"))
    total = toks.count()
    exact = {r.t: r.n for r in toks.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert all(t in got for t, n in exact.items() if n > 0.001 * total)
    assert all(exact[t] >= 0.0005 * total and abs(got[t] - exact[t]) <= 0.0001 * total for t in got)


def test_page_count_quantiles_rank_bounds(spark, data_dir):
    fetches = read_table(spark, os.path.join(data_dir, "sf0.1"), "pdf_fetches")
    counts = pdf.page_count(pdf.decoded_documents(fetches, text=None))
    values = sorted(r.num_pages for r in counts.collect() if r.num_pages is not None)
    n = len(values)
    for r in pdf.approx_page_count_quantiles(counts).collect():
        assert r.n_values == n
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert any(abs(k - r.q * n) <= 0.01 * n for k in ranks)
