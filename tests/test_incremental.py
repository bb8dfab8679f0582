"""Persistent tables updated run by run must equal one run over everything."""

import datetime
import os

from pyspark.sql import functions as F

from quire.operators import fetch
from quire.plans import scrape
from quire.schemas import PDF_FETCHES
from quire.sources.tables import read_table
from quire.sources.versions import read_parts


def _rows(df, drop=()):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=repr)


def test_incremental_scrape_over_growing_input(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    links = read_table(spark, root, "link_queue")
    fetches = read_table(spark, root, "pdf_fetches")
    mid_seq = links.select(F.percentile_approx("seq", 0.5)).first()[0]
    mid_time = fetches.select(F.percentile_approx("fetched_at", 0.5)).first()[0]
    table = f"{scratch}/incremental"
    scrape.incremental_scrape_records(links.where(F.col("seq") <= mid_seq),
                                      fetches.where(F.col("fetched_at") <= mid_time), table)
    scrape.incremental_scrape_records(links, fetches, table)
    again = scrape.incremental_scrape_records(links, fetches, table)
    once = scrape.incremental_scrape_records(links, fetches, f"{scratch}/once")
    assert _rows(again) == _rows(once)
    assert again.count() == again.select("pdf_url").distinct().count()


def test_archive_merge_is_idempotent_and_split_invariant(spark, data_dir, scratch):
    fetches = read_table(spark, os.path.join(data_dir, "sf0.001"), "pdf_fetches")
    mid = fetches.select(F.percentile_approx("fetched_at", 0.5)).first()[0]
    path = f"{scratch}/archive"
    fetch.archive_pdfs(fetches.where(F.col("fetched_at") > mid), path)
    fetch.archive_pdfs(fetches.where(F.col("fetched_at") <= mid), path)
    split = _rows(fetch.archive_pdfs(fetches, path))
    whole = _rows(fetch.archive_pdfs(fetches))
    assert split == whole


def test_archive_writes_each_body_once(spark, scratch):
    at = lambda day: datetime.datetime(2026, 3, day)
    log = lambda rows: spark.createDataFrame(rows, PDF_FETCHES)
    first = log([("http://a/x.pdf", at(1), 200, b"one")] * 3 + [("http://b/x.pdf", at(2), 200, b"two"), ("http://b/x.pdf", at(3), 500, None), ("http://c/y.pdf", at(1), 404, b"no")])
    path = f"{scratch}/archive"
    size = lambda: sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(path) for f in files)
    held = lambda df: sorted((r.pdf_url, r.file_name, r.fetched_at.day, bytes(r.content)) for r in df.collect())
    want = [("http://a/x.pdf", "x.pdf", 1, b"one"), ("http://b/x.pdf", "x.pdf", 2, b"two")]
    assert held(fetch.archive_pdfs(first, path)) == want
    before = size()
    assert held(fetch.archive_pdfs(first, path)) == want and size() == before
    news = log([("http://a/x.pdf", at(5), 200, b"three"), ("http://b/x.pdf", at(1), 200, b"old")])
    assert held(fetch.archive_pdfs(news, path)) == [("http://a/x.pdf", "x.pdf", 5, b"three"), want[1]]
    assert read_parts(spark, path).count() == 3                   # the old copy of b was never written
    assert held(fetch.archive_pdfs(log([]), f"{scratch}/none")) == []


def test_damage_is_an_error_and_half_written_versions_are_ignored(spark, scratch):
    import pytest
    from quire.sources.versions import read_current, write_next
    path = f"{scratch}/table"
    assert read_current(spark, path) is None
    write_next(spark.range(40), path)
    spark.range(5).write.parquet(f"{path}/version=2")
    os.remove(f"{path}/version=2/_SUCCESS")                  # as if the run had stopped before its commit
    assert read_current(spark, path).count() == 40
    write_next(read_current(spark, path).union(spark.range(2)), path)
    assert read_current(spark, path).count() == 42
    os.makedirs(f"{path}/version=4")
    for name, text in (("_SUCCESS", ""), ("part-0.parquet", "damaged")):
        with open(f"{path}/version=4/{name}", "w") as file:
            file.write(text)
    with pytest.raises(Exception):
        read_current(spark, path).count()
    assert spark.read.parquet(f"{path}/version=3").count() == 42
