"""Reports over small made-up tables, against answers worked out by hand."""
from datetime import datetime

import pytest

from quire.operators import links, ml, pdf
from quire.plans import scrape

FORM, NO_FORM = "Fillable PDF.", "Not a fillable PDF."
RECORDS = [  # seq, from_page, pdf_url, dl_status, scrape_status, is_fillable, num_pages
    (0, "p", "a.pdf", "Success", "Success", FORM, 3), (1, "p", "a.pdf", "Success", "Success", FORM, 3),
    (2, "q", "a.pdf", "Success", "Success", FORM, 3), (3, None, "b.pdf", "Success", "Failed", FORM, None),
    (4, "", "c.pdf", "Success", "Success", NO_FORM, 5), (5, "q", "d.pdf", "Failed", None, None, None)]


@pytest.fixture(scope="module")
def records(spark):
    return spark.createDataFrame(RECORDS, "seq long, from_page string, pdf_url string, dl_status string, scrape_status string, "
                                          "is_fillable string, num_pages int")


def rows(frame):
    return {tuple(r) for r in frame.collect()}


def test_status_summary(records):
    got = {(r.dl_status, r.scrape_status, r.is_fillable): (r.n, r.share) for r in scrape.scrape_status_summary(records).collect()}
    assert got == {("Success", "Success", FORM): (3, 0.5), ("Success", "Failed", FORM): (1, pytest.approx(1 / 6)),
                   ("Success", "Success", NO_FORM): (1, pytest.approx(1 / 6)), ("Failed", None, None): (1, pytest.approx(1 / 6))}


def test_form_catalog(records):
    assert rows(scrape.fillable_form_catalog(records)) == {("a.pdf", 3, 3, 2, 0), ("b.pdf", None, 1, 0, 3)}


def test_forms_by_referrer(records):
    assert rows(scrape.fillable_forms_by_referrer(records)) == {
        ("p", 2, 2, 2, 6), ("q", 2, 1, 1, 3), (None, 1, 1, 1, 0), ("", 1, 1, 0, 5)}


def test_new_links(spark):
    at = datetime(2026, 3, 1)
    queue = [(0, "https://h.example.org/a.pdf"), (1, "https://h.example.org/b.pdf"), (1, "https://h.example.org/b.pdf"),
             (2, "https://h.example.org/b.pdf"), (3, "https://h.example.org/c.docx"), (4, None)]
    queued = spark.createDataFrame([(s, at, "p", u, "c") for s, u in queue], "seq long, queued_at timestamp, from_page string, pdf_url string, crawler string")
    seen = spark.createDataFrame([("https://h.example.org/a.pdf",), (None,)], "pdf_url string")
    assert rows(links.new_links_since(queued, seen)) == {("https://h.example.org/b.pdf", 1, 2)}


def test_page_count_histogram(spark):
    counts = spark.createDataFrame([("a", 1), ("b", 1), ("c", 4), ("d", None)], "pdf_url string, num_pages int")
    assert rows(pdf.page_count_histogram(counts)) == {(1, 2, 2 / 3), (4, 1, 1.0), (None, 1, None)}


def test_page_text_quality(spark):
    decoded = spark.createDataFrame(
        [("scan", True, True, [(1, " "), (2, None), (3, "title"), (4, "")]), ("text", True, True, [(1, "words")]),
         ("empty", True, True, []), ("broken", False, False, None)],
        "pdf_url string, readable boolean, text_ok boolean, pages array<struct<page_no:int,text:string>>")
    assert rows(pdf.page_text_quality(decoded)) == {("scan", 4, 3, 0.75), ("text", 1, 0, 0.0)}


def test_clusters_and_topics_part_two_vocabularies(spark):
    words = ("river mill stone weir bridge bank", "permit fee licence office clerk stamp")
    docs = spark.createDataFrame([(i, f"the {words[i % 2]} " * (2 + i % 3)) for i in range(24)], "doc_id long, text string")
    cluster = {r.doc_id: r.cluster for r in ml.cluster_documents(docs, k=2).collect()}
    assert len(cluster) == 24 and cluster[0] != cluster[1]
    assert all(cluster[i] == cluster[i % 2] for i in cluster)

    mixes, terms = ml.topic_model(docs, k=2, stop_words=spark.createDataFrame([("the",)], "word string"))
    total = {}
    for r in mixes.collect():
        total[r.doc_id] = total.get(r.doc_id, 0) + r.weight
    assert total == {i: pytest.approx(1) for i in range(24)}
    assert {r.term for r in terms.collect()} == set(" ".join(words).split())
