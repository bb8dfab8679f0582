"""Streams over a queue split into files, stopped and restarted from checkpoints."""

import os

from pyspark.sql import functions as F

from quire.operators.links import dedupe_link_queue
from quire.plans import scrape
from quire.sources.tables import read_table
from quire.streaming import links as S


def _split_queue(spark, data_dir, folder, parts=4):
    q = read_table(spark, os.path.join(data_dir, "sf0.001"), "link_queue")
    bounds = list(q.select(F.percentile_approx("seq", [i / parts for i in range(1, parts)])).first()[0])
    edges = [None] + bounds + [None]
    for i in range(parts):
        part = q
        if edges[i] is not None:
            part = part.where(F.col("seq") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("seq") <= edges[i + 1])
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return q


def _feed(src, staged, upto):
    """Move the first ``upto`` staged parts into the streamed folder (simulated arrivals)."""
    for i in range(upto):
        name = f"part{i}"
        dst = os.path.join(src, "link_queue", f"{name}.parquet")
        if os.path.exists(dst):
            continue
        files = [f for f in os.listdir(os.path.join(staged, name)) if f.endswith(".parquet")]
        os.makedirs(os.path.dirname(dst), exist_ok=True)
        with open(os.path.join(staged, name, files[0]), "rb") as fi, open(dst, "wb") as fo:
            fo.write(fi.read())
        # Within a run, later parts of the queue come first: the results must not depend on it.
        os.utime(dst, (1_700_000_000 - i, 1_700_000_000 - i))


def test_stream_dedupe_and_scrape_survive_restart(spark, data_dir, scratch):
    staged, src = f"{scratch}/staged", f"{scratch}/src"
    queue = _split_queue(spark, data_dir, staged)
    fetches = read_table(spark, os.path.join(data_dir, "sf0.001"), "pdf_fetches")
    out, ck = f"{scratch}/dedupe", f"{scratch}/dedupe_ck"
    sout, sck = f"{scratch}/scrape", f"{scratch}/scrape_ck"
    uout, uck = f"{scratch}/urls", f"{scratch}/urls_ck"
    for upto in (2, 4):          # first run sees half the queue; the restart sees the rest
        _feed(src, staged, upto)
        S.stream_dedupe_links(S.stream_links(spark, src, files_per_batch=1), out, ck)
        S.scrape_stream(S.stream_links(spark, src, files_per_batch=1), lambda: fetches, sout, sck)
        S.stream_new_urls(S.stream_links(spark, src, files_per_batch=1), uout, uck)
    firsts = sorted((r.pdf_url, r.first_seq) for r in S.new_urls_result(spark, uout).collect())
    want = sorted((r.pdf_url, r.s) for r in queue.where(F.col("pdf_url").contains(".pdf"))
                  .groupBy("pdf_url").agg(F.min("seq").alias("s")).collect())
    assert firsts == want
    got = spark.read.parquet(out)
    assert got.count() == got.select("seq").distinct().count() == dedupe_link_queue(queue).count()
    assert _same_records(S.scrape_stream_result(spark, sout), scrape.scrape_records(queue, fetches))


def _same_records(streamed, batch) -> bool:
    """Equal but for ids, which must be dense; texts by their digest."""
    ids = sorted(r.pdf_id for r in streamed.select("pdf_id").collect())
    columns = [F.md5("text").alias("text") if c == "text" else c for c in batch.columns if c != "pdf_id"]
    one, other = (sorted(map(tuple, rows.select(*columns).collect()), key=repr) for rows in (streamed, batch))
    return one == other and ids == list(range(len(ids)))


def test_written_records_keep_their_ids(spark, data_dir, scratch):
    staged, src, out = f"{scratch}/staged", f"{scratch}/src", f"{scratch}/out"
    queue = _split_queue(spark, data_dir, staged, parts=2)
    fetches = read_table(spark, os.path.join(data_dir, "sf0.001"), "pdf_fetches")
    # The later half of the queue comes first, so smaller seqs arrive after larger ones were numbered.
    os.rename(f"{staged}/part0", f"{staged}/late")
    os.rename(f"{staged}/part1", f"{staged}/part0")
    os.rename(f"{staged}/late", f"{staged}/part1")
    _feed(src, staged, 1)
    S.scrape_stream(S.stream_links(spark, src), lambda: fetches, out, f"{scratch}/ck")
    before = {r.seq: r.pdf_id for r in S.scrape_stream_result(spark, out).collect()}
    _feed(src, staged, 2)
    S.scrape_stream(S.stream_links(spark, src), lambda: fetches, out, f"{scratch}/ck")
    after = {r.seq: r.pdf_id for r in S.scrape_stream_result(spark, out).collect()}
    assert len(before) < len(after) == queue.select("seq").distinct().count()
    assert before.items() <= after.items() and sorted(after.values()) == list(range(len(after)))


def test_capped_runs_take_every_link_once(spark, data_dir, scratch):
    staged, src, out, ck = f"{scratch}/staged", f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    queue = _split_queue(spark, data_dir, staged, parts=2)
    fetches = read_table(spark, os.path.join(data_dir, "sf0.001"), "pdf_fetches")
    pages = {"maxpages": 0, "base": 2, "sample_size": 3}
    n = queue.select("seq").distinct().count()
    cap = -(-n // 3)
    _feed(src, staged, 2)

    def fails():
        raise OSError("made up for the test: the fetch log can't be read")

    S.scrape_in_runs(S.stream_links(spark, src), lambda: fetches, out, ck, cap, max_runs=1, **pages)
    try:
        S.scrape_in_runs(S.stream_links(spark, src), fails, out, ck, cap, **pages)
        raise AssertionError("the failure was hidden")
    except OSError:
        pass
    assert S.scrape_runs_result(spark, out).count() == cap        # the rest stays queued
    S.scrape_in_runs(S.stream_links(spark, src), lambda: fetches, out, ck, cap, **pages)
    result = S.scrape_runs_result(spark, out)
    assert sorted((r.run, r["count"]) for r in result.groupBy("run").count().collect()) == [(0, cap), (1, cap), (2, n - 2 * cap)]
    columns = ["seq", "from_page", "pdf_url", "dl_status", "scrape_status", "num_pages", "num_pages_scraped", "is_fillable", "text"]
    batch = scrape.scrape_records(queue, fetches, **pages)
    assert sorted(map(tuple, result.select(columns).collect()), key=repr) == sorted(map(tuple, batch.select(columns).collect()), key=repr)
    S.scrape_in_runs(S.stream_links(spark, src), fails, out, ck, cap, **pages)     # nothing left to take
    assert S.scrape_runs_result(spark, f"{scratch}/unused").count() == 0


def test_tables_stored_as_folders(spark, data_dir, scratch):
    queue = read_table(spark, os.path.join(data_dir, "sf0.001"), "link_queue")
    queue.repartition(3).write.parquet(f"{scratch}/link_queue.parquet")
    S.stream_dedupe_links(S.stream_links(spark, scratch), f"{scratch}/out", f"{scratch}/checkpoint")
    assert spark.read.parquet(f"{scratch}/out").count() == dedupe_link_queue(queue).count()
