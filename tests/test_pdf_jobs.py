import os

import pyarrow as pa

from pyspark.sql import functions as F

from quire.operators import pdf
from quire.operators.fetch import good_current_copies
from quire.sources.tables import read_table


def test_in_place_decoding_equals_decoding_current_copies(spark, data_dir):
    fetches = read_table(spark, os.path.join(data_dir, "odd"), "pdf_fetches")
    moved = pdf.decode_pdfs(good_current_copies(fetches).select("pdf_url", "fetched_at", "content"))
    in_place = pdf.decoded_documents(fetches)

    def rows(d):
        return sorted(tuple(r) for r in d.select("pdf_url", "fetched_at", "readable", "declared_pages",
                                                 "n_pages", "text_ok", F.to_json("pages")).collect())
    assert rows(in_place) == rows(moved)


def test_only_current_copies_are_decoded(spark, monkeypatch):
    import datetime as dt
    from quire.schemas import PDF_FETCHES
    from tests import pdfgen
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(f"https://h/{u}.pdf", start + dt.timedelta(days=i), 200, pdfgen.make([[f"copy {i}"]])) for u in range(3) for i in range(10)]
    decoded = []
    whole = pdf.decode_pdfs
    monkeypatch.setattr(pdf, "decode_pdfs", lambda df, **kw: decoded.append(df.count()) or whole(df, **kw))
    wanted = spark.createDataFrame([("https://h/0.pdf",), ("https://h/2.pdf",), ("https://h/none.pdf",)], "u string")
    out = pdf.latest_decoded(spark.createDataFrame(rows, PDF_FETCHES), only_urls=wanted, url_col="u").collect()
    assert decoded == [2]
    assert sorted((r.pdf_url, r.pages[0].text.strip()) for r in out) == [("https://h/0.pdf", "copy 9"), ("https://h/2.pdf", "copy 9")]


def test_white_space_after_the_end_is_allowed(spark):
    from quire.operators.fetch import body_verdict
    bodies = {"ok": b"%PDF-1.4 x %%EOF" + b"\n" * 5000, "truncated": b"%PDF-1.4 x %%EO" + b"\n" * 5000, "empty": b"", "not_pdf": b"<html>"}
    frame = spark.createDataFrame([(k, 200, b) for k, b in bodies.items()], "want string, http_status int, content binary")
    assert all(r.want == r.got for r in frame.select("want", body_verdict().alias("got")).collect())


def test_revisions_tell_what_changed(spark):
    import datetime as dt
    from quire.schemas import PDF_FETCHES
    from tests import pdfgen
    day = [dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc) for d in range(1, 8)]
    field = {"annots": {1: "[20 0 R]"}, "extra": {20: b"<< /Type /Annot /Subtype /Widget /FT /Tx >>"}}
    copies = [pdfgen.make([["a"]]), None, pdfgen.make([["a"]], flate=True), pdfgen.make([["b"], ["c"]]), pdfgen.make([["b"], ["c"]], **field), b"%PDF broken"]
    rows = [("https://h/a.pdf", day[i], 200 if c else 404, c) for i, c in enumerate(copies)]
    rows += [rows[3], ("https://h/b.pdf", day[0], 200, copies[0]), ("https://h/b.pdf", day[1], 200, copies[0])]
    out = pdf.document_revisions(spark.createDataFrame(rows, PDF_FETCHES)).orderBy("fetched_at").collect()
    assert [(r.previous_num_pages, r.num_pages, r.text_changed) for r in out] == [(1, 1, False), (1, 2, True), (2, 2, False), (2, None, None)]
    assert [r.is_fillable for r in out] == [pdf.NOT_FILLABLE, pdf.NOT_FILLABLE, pdf.FILLABLE, pdf.CHECK_FAILED]


def test_decoded_rows_leave_the_worker_in_small_groups(spark, monkeypatch):
    df, taken = spark.createDataFrame([], "pdf_url string, content binary"), []
    monkeypatch.setattr(type(df), "mapInArrow", lambda self, run, schema: taken.append(run) or self)
    pdf.decode_pdfs(df)
    batch = pa.record_batch({"pdf_url": [f"u{i}" for i in range(5000)], "content": [b"made-up body, not a PDF"] * 5000})
    groups = list(taken[0]([batch]))
    assert max(g.num_rows for g in groups) <= 2048
    assert [u for g in groups for u in g.column("pdf_url").to_pylist()] == batch.column("pdf_url").to_pylist()
