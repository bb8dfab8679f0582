"""Scrape records from made-up queues and fetch logs with hand-built PDFs."""

import datetime as dt

from pyspark.sql import functions as F

from quire.operators import pdf as P
from quire.plans import scrape
from quire.schemas import LINK_QUEUE, PDF_FETCHES, SCRAPE_COLUMNS
from tests import pdfgen

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

WIDGET_TX = b"<< /Type /Annot /Subtype /Widget /FT /Tx >>"
SHAPES = {
    # name: (annots per page, extra objects, default verdict, compat verdict)
    "none": ({}, {}, P.NOT_FILLABLE, P.NOT_FILLABLE),
    "tx": ({1: "[120 0 R]"}, {120: WIDGET_TX}, P.FILLABLE, P.FILLABLE),
    "sig": ({1: "[120 0 R]"}, {120: b"<< /Subtype /Widget /FT /Sig >>"}, P.NOT_FILLABLE, P.NOT_FILLABLE),
    "link_first": ({1: "[121 0 R 120 0 R]"}, {120: WIDGET_TX, 121: b"<< /Subtype /Link >>"}, P.FILLABLE, P.NOT_FILLABLE),
    "inline_array": ({1: "[120 0 R]"}, {120: WIDGET_TX}, P.FILLABLE, P.NOT_FILLABLE),
    "inherited": ({1: "[120 0 R]"}, {120: b"<< /Subtype /Widget /Parent 122 0 R >>", 122: b"<< /FT /Tx >>"},
                  P.FILLABLE, P.CHECK_FAILED),
    "inline_dict": ({1: "124 0 R"}, {124: b"[<< /Subtype /Widget /FT /Tx >>]"}, P.FILLABLE, P.CHECK_FAILED),
    "last_page": ({7: "[120 0 R]"}, {120: WIDGET_TX}, P.NOT_FILLABLE, P.NOT_FILLABLE),
    "empty": ({1: "124 0 R"}, {124: b"[]"}, P.NOT_FILLABLE, P.NOT_FILLABLE),
}


def _pdf(shape, n_pages=7):
    annots, extra, _, _ = SHAPES[shape]
    if shape == "inline_array":
        annots = {1: "[120 0 R]"}
        pdf = pdfgen.make([[f"{shape} page {i}"] for i in range(n_pages)], annots={}, extra=extra)
        return pdf.replace(b"/MediaBox [0 0 612 792] /Contents 11 0 R", b"/MediaBox [0 0 612 792] /Contents 11 0 R /Annots [120 0 R]")
    ann = {k: v for k, v in annots.items()}
    if shape in ("tx", "sig", "link_first", "last_page", "inherited"):
        ann = {k: "130 0 R" for k in annots}
        extra = dict(extra)
        extra[130] = annots[list(annots)[0]].encode()
    return pdfgen.make([[f"{shape} page {i}"] for i in range(n_pages)], annots=ann, extra=extra)


def _inputs(spark):
    links, fetches = [], []
    seq = 0
    for shape in SHAPES:
        url = f"https://example.org/files/{shape} form.pdf"
        links.append((seq, T0, "https://example.org/index", url, "c1"))
        fetches.append((url.replace(" ", "%20"), T0, 200, _pdf(shape)))
        seq += 1
    # A queued twice, a repeated delivery, failures and non-PDF links (all made up).
    links.append((seq, T0, "https://example.org/index", "https://example.org/files/tx form.pdf", "c1")); seq += 1
    links.append((seq, T0, None, None, "c2"))
    links.append((seq, T0, None, None, "c2")); seq += 1
    links.append((seq, T0, "", "https://example.org/page.html", "c2")); seq += 1
    links.append((seq, T0, "", "https://example.org/missing.pdf", "c2")); seq += 1
    links.append((seq, T0, "", "https://example.org/html.pdf", "c2")); seq += 1
    links.append((seq, T0, "", "https://example.org/gone.pdf", "c2")); seq += 1
    fetches.append(("https://example.org/html.pdf", T0, 200, b"<html>not a pdf</html>"))
    fetches.append(("https://example.org/gone.pdf", T0, 200, _pdf("tx")))
    fetches.append(("https://example.org/gone.pdf", T0 + dt.timedelta(days=1), 404, None))
    return (spark.createDataFrame(links, LINK_QUEUE).repartition(3),
            spark.createDataFrame(fetches, PDF_FETCHES))


def test_scrape_links_records(spark, scratch):
    links, fetches = _inputs(spark)
    recs = scrape.scrape_links(links, fetches, maxpages=5, output_path=f"{scratch}/a")
    assert recs.columns == SCRAPE_COLUMNS
    rows = {r.pdf_url: r for r in recs.collect()}
    assert recs.count() == recs.select("pdf_id").distinct().count() == len(SHAPES) + 6
    assert sorted(r.pdf_id for r in recs.collect()) == list(range(len(SHAPES) + 6))
    for shape, (_, _, verdict, _) in SHAPES.items():
        r = rows[f"https://example.org/files/{shape} form.pdf"]
        assert (r.dl_status, r.scrape_status, r.num_pages, r.num_pages_scraped) == ("Success", "Success", 7, 5)
        assert r.is_fillable == verdict, shape
        assert r.text.count("\f") == 5 and "page 0" in r.text and "page 5" not in r.text
    assert rows[None].dl_status == "Error" and rows[None].scrape_status is None
    assert rows["https://example.org/page.html"].dl_status == "Not a PDF"
    assert rows["https://example.org/missing.pdf"].dl_status == "Failed"
    assert rows["https://example.org/gone.pdf"].dl_status == "Failed"
    bad = rows["https://example.org/html.pdf"]
    assert (bad.dl_status, bad.scrape_status, bad.is_fillable, bad.num_pages_scraped, bad.text) == \
        ("Success", "Failed", P.CHECK_FAILED, 0, None)


def test_scrape_links_compat_verdicts(spark, scratch):
    links, fetches = _inputs(spark)
    recs = scrape.scrape_links(links, fetches, maxpages=5, compat=True)
    rows = {r.pdf_url: r for r in recs.collect()}
    for shape, (_, _, _, verdict) in SHAPES.items():
        assert rows[f"https://example.org/files/{shape} form.pdf"].is_fillable == verdict, shape
    assert rows["https://example.org/html.pdf"].num_pages_scraped == 5


def test_result_does_not_depend_on_partitioning(spark):
    links, fetches = _inputs(spark)
    a = scrape.scrape_links(links.coalesce(1), fetches).drop("text").collect()
    b = scrape.scrape_links(links.repartition(7), fetches.repartition(5)).drop("text").collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_sampled_pages_and_cap(spark):
    links, fetches = _inputs(spark)
    recs = scrape.scrape_links(links, fetches, maxpages=0, base=2, sample_size=3, to_scrape=3)
    assert recs.count() == 3
    r = recs.where(F.col("pdf_id") == 0).first()
    assert r.num_pages_scraped == 5 and "page 0" in r.text and "page 1" in r.text


def test_scrape_text_all_pages(spark):
    links, fetches = _inputs(spark)
    rows = {r.pdf_url: r for r in scrape.scrape_text(links, fetches).collect()}
    assert None not in rows
    r = rows["https://example.org/files/tx form.pdf"]
    assert (r.dl_status, r.scrape_status) == ("Success", "Success") and r.text.count("\f") == 7
    assert rows["https://example.org/page.html"].dl_status == "Not a PDF"
    assert rows["https://example.org/html.pdf"].scrape_status == "Failed" and rows["https://example.org/html.pdf"].text is None
