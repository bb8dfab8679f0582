"""The download queue against a plain simulation of its turns, and downloads kept as files."""
import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quire.plans import downloads
from quire.schemas import LINK_QUEUE, PDF_FETCHES
from quire.sources.tables import read_table
from quire.sources.versions import read_parts
from tests import pdfgen


def simulate(links, fetches):
    """Turn by turn, host by host."""
    log = collections.defaultdict(dict)
    for r in fetches:
        log[r.pdf_url][r.fetched_at] = r.http_status == 200 and r.content is not None
    queues = collections.defaultdict(list)
    for r in sorted((r for r in links if r.pdf_url and ".pdf" in r.pdf_url and r.pdf_url.startswith(("http://", "https://"))), key=lambda r: r.seq):
        url = r.pdf_url.replace(" ", "%20")
        host = url.split("://")[1].split("/")[0].split("?")[0].split("#")[0].lower()
        if url not in queues[host]:
            queues[host].append(url)
    out = {}
    for host, queue in queues.items():
        asked, turn = collections.Counter(), 0
        while queue:
            url = queue.pop(0)
            answers = [good for _, good in sorted(log[url].items())]
            good = bool(answers) and answers[min(asked[url], len(answers) - 1)]
            asked[url] += 1
            out[url] = (host, asked[url], turn, "Success" if good else "Failed")
            if not good and asked[url] < 3:
                queue.append(url)
            turn += 1
    return out


@pytest.mark.parametrize("turns_at_once", [10_000, 37])
def test_queue_equals_simulation_and_resumes(spark, data_dir, scratch, turns_at_once):
    root = os.path.join(data_dir, "sf0.001")
    links, fetches = read_table(spark, root, "link_queue"), read_table(spark, root, "pdf_fetches")
    ask, calls = downloads.from_log(fetches), []

    def stops_once(requests):
        calls.append(requests.count())
        if len(calls) == 2:
            raise OSError("made up for the test: the run is stopped")
        return ask(requests)

    with pytest.raises(OSError):
        downloads.download_queue(links, stops_once, f"{scratch}/store", turns_at_once)
    got = downloads.download_queue(links, stops_once, f"{scratch}/store", turns_at_once).collect()
    want = simulate(links.collect(), fetches.collect())
    assert {r.request_url: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert read_parts(spark, f"{scratch}/store").count() == sum(n for _, n, _, _ in want.values())
    before = len(calls)
    assert downloads.download_queue(links, stops_once, f"{scratch}/store", turns_at_once).count() == len(want)
    assert len(calls) == before                                   # nothing is requested again


def test_downloads_are_kept_and_scraped(spark, scratch):
    day = dt.datetime(2026, 3, 1)
    form = pdfgen.make([["first"], ["second"]])
    bodies = {"https://a/x.pdf": (200, form), "https://b/x.pdf": (200, b"damaged"), "https://b/y%20z.pdf": (200, b""), "https://c/gone.pdf": (404, b"no")}
    log = spark.createDataFrame([(u, day, s, c) for u, (s, c) in bodies.items()], PDF_FETCHES)
    queued = ["https://a/x.pdf", "https://a/x.pdf", "https://b/x.pdf", "https://b/y z.pdf", "https://c/gone.pdf", "https://never/met.pdf", None, "page.html"]
    links = spark.createDataFrame([(i, day, "p", u, "c") for i, u in enumerate(queued)], LINK_QUEUE)
    asked = []

    def ask(requests):
        asked.append(sorted(r.request_url for r in requests.collect()))
        return downloads.from_log(log)(requests)

    rows = {r.request_url: r for r in downloads.download_and_scrape(links, ask, f"{scratch}/store").collect()}
    assert {u: (r.dl_status, r.scrape_status, r.num_pages) for u, r in rows.items()} == {
        "https://a/x.pdf": ("Success", "Success", 2), "https://b/x.pdf": ("Success", "Failed", None), "https://b/y%20z.pdf": ("Success", "Failed", None),
        "https://c/gone.pdf": ("Failed", None, None), "https://never/met.pdf": ("Failed", None, None)}
    for url in ("https://a/x.pdf", "https://b/x.pdf", "https://b/y%20z.pdf"):
        with open(rows[url].stored_path, "rb") as file:
            assert file.read() == bodies[url][1]
    assert rows["https://b/y%20z.pdf"].stored_path.endswith("/y_z.pdf")
    again = downloads.download_and_scrape(links, ask, f"{scratch}/store").collect()
    assert {r.request_url: r for r in again} == rows
    assert len(asked[0]) == 5 and asked[1] == ["https://c/gone.pdf", "https://never/met.pdf"]
