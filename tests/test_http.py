import os

from quire.sources import http
from tests import pdfgen


def test_download_from_mirror(spark, scratch):
    mirror = os.path.join(scratch, "mirror")
    os.makedirs(mirror)
    body = pdfgen.make([["mirrored page"]])
    with open(os.path.join(mirror, "annual_report_7.pdf"), "wb") as f:
        f.write(body)
    with open(os.path.join(mirror, "big.pdf"), "wb") as f:
        f.write(b"%PDF-" + b"0" * 5000)
    urls = ["https://h.example.org/x/annual%20report%207.pdf", "https://h.example.org/missing.pdf",
            "https://h.example.org/big.pdf", None]
    reqs = spark.createDataFrame([(u,) for u in urls], "request_url string")
    got = {r.pdf_url: r for r in http.download(reqs, mirror=mirror, max_bytes=4096).collect()}
    assert set(got) == set(urls[:3])
    ok = got[urls[0]]
    assert (ok.dl_status, ok.http_status, bytes(ok.content)) == ("Success", 200, body)
    assert got[urls[1]].dl_status == "Failed" and got[urls[1]].content is None
    assert got[urls[2]].error == "body exceeds size limit"


def test_only_http_urls_are_fetched():
    assert http.fetch_one("file:///etc/passwd", 1.0, 100, None, "passwd")[2:] == ("Failed", "scheme not allowed")


def test_read_stored_pdf_files_and_decode(spark, scratch):
    from quire.operators import fetch, pdf
    folder = os.path.join(scratch, "store")
    os.makedirs(folder)
    for i in range(3):
        with open(os.path.join(folder, f"form_{i}.pdf"), "wb") as f:
            f.write(pdfgen.make([[f"page {p}"] for p in range(i + 1)]))
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not a pdf")
    stored = fetch.read_pdf_directory(spark, folder)
    counts = {os.path.basename(r.pdf_url): r.num_pages
              for r in pdf.page_count(pdf.decode_pdfs(stored, text=None)).collect()}
    assert counts == {"form_0.pdf": 1, "form_1.pdf": 2, "form_2.pdf": 3}


def test_download_and_scrape_in_one_run(spark, scratch):
    import datetime as dt
    from quire.plans.scrape import download_and_scrape
    from quire.schemas import LINK_QUEUE
    from tests import pdfgen
    os.makedirs(f"{scratch}/mirror")
    for name, body in (("a.pdf", pdfgen.make([["first"], ["second"]])), ("b_c.pdf", b"damaged")):
        with open(f"{scratch}/mirror/{name}", "wb") as file:
            file.write(body)
    now = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    queued = ["https://h/a.pdf", "https://h/b c.pdf", "https://h/gone.pdf", "https://h/page.html", None, "https://h/a.pdf"]
    links = spark.createDataFrame([(i, now, "p", u, "c") for i, u in enumerate(queued)], LINK_QUEUE)
    out = download_and_scrape(links, f"{scratch}/log", mirror=f"{scratch}/mirror").orderBy("pdf_id").collect()
    assert [(r.dl_status, r.scrape_status, r.num_pages) for r in out] == [
        ("Success", "Success", 2), ("Success", "Failed", None), ("Failed", None, None), ("Not a PDF", None, None), ("Error", None, None), ("Success", "Success", 2)]
    assert "".join(out[0].text.split()) == "firstsecond"
    assert spark.read.parquet(f"{scratch}/log").count() == 3
