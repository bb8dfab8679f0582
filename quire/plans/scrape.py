"""Scrape plans: queued links become one status-bearing record per arrival.

Plan shape (batch)::

    link_queue ─ dedupe(seq) ─ [cap] ─ dense ids ─┐
                                                  ├─ join on request_url ─ records ─ write
    distinct request URLs ─ fetch lookup ─ persist ─ decode (once per URL) ─┘

Each distinct URL is fetched and decoded once, however many times it is
queued; its compact decoded result, not its bytes, is joined back to the
arrivals.  A URL queued very often is a skewed join key, which adaptive
execution splits (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import urls
from quire.operators import pdf
from quire.operators.fetch import fetch_requests, link_status
from quire.operators.ids import dense_ids
from quire.operators.links import dedupe_link_queue, limit_links
from quire.schemas import MENTION, SCRAPE_COLUMNS
from quire.sources.versions import read_current, write_next
from pyspark.sql.types import ArrayType


def _arrivals(links: DataFrame, to_scrape: int | None) -> DataFrame:
    arr = limit_links(links, to_scrape) if to_scrape is not None else dedupe_link_queue(links)
    arr = arr.select("seq", "from_page", "pdf_url")
    return dense_ids(arr, ["seq"], "pdf_id").select(
        "seq", "pdf_id", "from_page", "pdf_url",
        urls.escape_url("pdf_url").alias("request_url"),
        link_status("pdf_url").alias("_pre"))


def fetch_and_decode(requests: DataFrame, fetches: DataFrame, spec: pdf.TextSpec | str) -> DataFrame:
    """Per distinct request URL: download status plus the decoded document.

    The fetch log is the stored copy of every download, so nothing is ever
    fetched twice; a URL with no row is ``Failed``, as is one whose latest
    row is not status 200 with a body.  Bodies are decoded in place (see
    :func:`quire.operators.pdf.latest_decoded`), never shuffled.
    """
    latest = (pdf.latest_decoded(fetches, spec, only_urls=requests, url_col="request_url")
                 .withColumnRenamed("pdf_url", "request_url"))
    found = requests.select("request_url").distinct().join(latest, "request_url", "left")
    ok = (F.col("http_status") == 200) & F.coalesce(F.col("has_body"), F.lit(False))
    return found.withColumn("dl_status", F.when(ok, "Success").otherwise("Failed"))


def per_url_outcome(decoded: DataFrame, maxpages: int, compat: bool) -> DataFrame:
    """Statuses, page counts, text and verdict for each fetched URL."""
    ok = F.col("dl_status") == "Success"
    text_ok = F.col("readable") & F.col("text_ok")
    num_pages = F.when(F.col("readable"), F.col("declared_pages"))
    if compat:
        scraped = (F.when(num_pages.isNotNull() & (num_pages != 0) & (num_pages < maxpages), num_pages)
                    .otherwise(F.lit(maxpages)))
    else:
        scraped = F.when(text_ok, pdf.pages_extracted(F.col("pages"))).otherwise(F.lit(0))
    return decoded.select(
        "request_url", "fetched_at", F.col("dl_status").alias("_fetched"),
        F.when(ok, F.when(text_ok, "Success").otherwise("Failed")).alias("scrape_status"),
        F.when(ok, num_pages).cast("int").alias("num_pages"),
        F.when(ok, scraped).cast("int").alias("num_pages_scraped"),
        F.when(ok, pdf.fillable_verdict(maxpages, compat)).alias("is_fillable"),
        F.when(ok & text_ok, pdf.joined_text(F.col("pages"))).alias("text"),
        F.when(ok & ~text_ok, F.coalesce("text_error", "parse_error")).alias("error"))


def scrape_records(links: DataFrame, fetches: DataFrame, maxpages: int = 5, base: int = 0,
                   sample_size: int = 0, to_scrape: int | None = None, seed: str = "7",
                   compat: bool = False) -> DataFrame:
    """Scrape records with ``seq`` kept, before writing (see :func:`scrape_links`)."""
    arrivals = _arrivals(links, to_scrape)
    requests = arrivals.where(F.col("_pre").isNull()).select("request_url").distinct()
    spec = pdf.TextSpec(maxpages=maxpages, base=base, k=sample_size, seed=seed, compat=compat)
    outcome = per_url_outcome(fetch_and_decode(requests, fetches, spec), maxpages, compat)
    joined = arrivals.join(outcome, "request_url", "left")
    dl = F.coalesce(F.col("_pre"), F.col("_fetched"), F.lit("Failed"))
    success = dl == "Success"
    return joined.select(
        "seq", "pdf_id", "from_page", "pdf_url", dl.alias("dl_status"),
        *[F.when(success, F.col(c)).alias(c) for c in
          ("scrape_status", "num_pages", "num_pages_scraped", "is_fillable", "text")],
        F.lit(None).cast(ArrayType(MENTION)).alias("nlp"),
        F.when(success, F.col("error")).alias("error"))


def scrape_links(links: DataFrame, fetches: DataFrame, maxpages: int = 5, base: int = 0,
                 sample_size: int = 0, to_scrape: int | None = None, output_path: str | None = None,
                 seed: str = "7", compat: bool = False, entities=None) -> DataFrame:
    """Turn every queued arrival into one scrape record (the eleven record columns).

    ``maxpages`` caps the pages read (0 = all), ``base`` and ``sample_size``
    choose leading pages plus a seeded sample of the rest, and ``to_scrape``
    caps the arrivals taken from the front of the queue (later ones stay in
    the queue).  With ``output_path`` the records are written there as a
    Parquet table and the written table is returned.  ``entities`` optionally maps the text column to
    mention arrays (see :mod:`quire.operators.entities`).
    """
    recs = scrape_records(links, fetches, maxpages, base, sample_size, to_scrape, seed, compat)
    if entities is not None:
        recs = recs.withColumn("nlp", entities(F.col("text")))
    recs = recs.select(*SCRAPE_COLUMNS)
    if output_path:
        recs.write.mode("overwrite").parquet(f"{output_path}/records")
        return links.sparkSession.read.parquet(f"{output_path}/records")
    return recs


def download_and_scrape(links: DataFrame, store_path: str, mirror: str | None = None, **scrape) -> DataFrame:
    """Download every queued PDF link once, keep the answers, and scrape the kept copies.

    Answers are appended to the fetch log at ``store_path``, on storage that
    all workers share, so a later run or report reads them without fetching
    again.  ``mirror`` names a folder to read bodies from instead of the
    network; ``scrape`` takes the options of :func:`scrape_links`.
    """
    from quire.sources.http import download
    spark = links.sparkSession
    requests = links.where(urls.is_pdf_url("pdf_url")).select(urls.escape_url("pdf_url").alias("request_url"))
    download(requests, mirror=mirror).write.mode("append").parquet(store_path)
    return scrape_links(links, spark.read.parquet(store_path), **scrape)


def scrape_text(links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per distinct queued URL: download status, extraction status and full text."""
    distinct = (links.select("pdf_url").where(F.col("pdf_url").isNotNull()).distinct()
                     .select("pdf_url", urls.escape_url("pdf_url").alias("request_url"),
                             link_status("pdf_url").alias("_pre")))
    requests = distinct.where(F.col("_pre").isNull()).select("request_url").distinct()
    outcome = per_url_outcome(fetch_and_decode(requests, fetches, "all"), 0, False)
    joined = distinct.join(outcome, "request_url", "left")
    dl = F.coalesce(F.col("_pre"), F.col("_fetched"), F.lit("Failed"))
    return joined.select("pdf_url", dl.alias("dl_status"),
                         F.when(dl == "Success", F.col("scrape_status")).alias("scrape_status"),
                         F.when(dl == "Success", F.col("text")).alias("text"))


# ---------------------------------------------------------------- reports on records

def pages_scraped(records: DataFrame) -> DataFrame:
    return records.select("seq", "dl_status", "scrape_status", "num_pages_scraped")


def pages_scraped_compat(records: DataFrame) -> DataFrame:
    return records.select("seq", "dl_status", "num_pages", "num_pages_scraped")


def fillable_forms_by_referrer(records: DataFrame) -> DataFrame:
    """Per referring page: links, downloads, fillable forms and PDF pages."""
    return records.groupBy("from_page").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.count(F.when(F.col("dl_status") == "Success", 1)).alias("n_downloaded"),
        F.count(F.when(F.col("is_fillable") == pdf.FILLABLE, 1)).alias("n_fillable"),
        F.coalesce(F.sum("num_pages"), F.lit(0)).cast("long").alias("n_pages"))


def scrape_status_summary(records: DataFrame) -> DataFrame:
    total = records.select(F.count(F.lit(1))).scalar()
    return (records.groupBy("dl_status", "scrape_status", "is_fillable")
                   .agg(F.count(F.lit(1)).alias("n"))
                   .withColumn("share", F.col("n") / total))


def fillable_form_catalog(records: DataFrame) -> DataFrame:
    """Distinct fillable forms with page counts and how widely they are linked."""
    forms = records.where(F.col("is_fillable") == pdf.FILLABLE)
    # Distinct (url, referrer) first: a hot referrer or URL is combined map-side.
    refs = (forms.where(F.col("from_page").isNotNull() & (F.col("from_page") != ""))
                 .select("pdf_url", "from_page").distinct()
                 .groupBy("pdf_url").agg(F.count(F.lit(1)).alias("n_referrers")))
    base = forms.groupBy("pdf_url").agg(F.max("num_pages").alias("num_pages"),
                                        F.count(F.lit(1)).alias("n_arrivals"),
                                        F.min("seq").alias("first_seq"))
    return (base.join(refs, "pdf_url", "left")
                .select("pdf_url", "num_pages", "n_arrivals",
                        F.coalesce("n_referrers", F.lit(0)).cast("long").alias("n_referrers"), "first_seq"))


def retry_failed_links(links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Distinct PDF links whose download failed, with the last fetch status; no body is read."""
    per_url = (dedupe_link_queue(links).where(urls.is_pdf_url("pdf_url"))
               .groupBy("pdf_url").agg(F.count(F.lit(1)).alias("n_arrivals"), F.max("seq").alias("last_seq"))
               .withColumn("request_url", urls.escape_url("pdf_url")))
    last = fetches.groupBy(F.col("pdf_url").alias("request_url")).agg(
        F.max_by(F.struct("http_status", F.col("content").isNotNull().alias("has_body")), "fetched_at").alias("last"))
    good = (F.col("last.http_status") == 200) & F.col("last.has_body")
    return (per_url.join(last, "request_url", "left").where(~F.coalesce(good, F.lit(False)))
                   .select("pdf_url", "n_arrivals", "last_seq", F.col("last.http_status").alias("last_status")))


# ---------------------------------------------------------------- incremental table

INCREMENTAL_COLUMNS = ["pdf_url", "request_url", "fetched_at", "dl_status", "scrape_status",
                       "num_pages", "is_fillable", "text"]


def incremental_scrape_records(links: DataFrame, fetches: DataFrame, table_path: str,
                               maxpages: int = 5) -> DataFrame:
    """Bring the per-URL scrape table at ``table_path`` up to date.

    Only URLs that are new, or whose latest fetch changed since the stored
    row, are fetched and decoded; other rows are carried over unchanged.
    Each run writes a complete new version of the table; a failed run leaves
    the last complete one in place.
    """
    spark = links.sparkSession
    wanted = (links.select("pdf_url").where(urls.is_pdf_url("pdf_url")).distinct()
                   .withColumn("request_url", urls.escape_url("pdf_url")))
    latest = (fetches.groupBy("pdf_url").agg(F.max("fetched_at").alias("fetched_at"))
                     .withColumnRenamed("pdf_url", "request_url"))
    current = wanted.join(latest, "request_url", "left").select("pdf_url", "request_url", "fetched_at")
    prev = read_current(spark, table_path)
    if prev is not None:
        same = (current.alias("c").join(prev.alias("p"),
                                        (F.col("c.pdf_url") == F.col("p.pdf_url"))
                                        & F.col("c.fetched_at").eqNullSafe(F.col("p.fetched_at")))
                       .select("p.*"))
        todo = current.join(same.select("pdf_url"), "pdf_url", "left_anti")
    else:
        same, todo = None, current
    requests = todo.select("request_url").distinct()
    outcome = per_url_outcome(fetch_and_decode(requests, fetches, pdf.TextSpec(maxpages=maxpages)),
                              maxpages, False)
    fresh = todo.join(outcome.drop("fetched_at"), "request_url", "left").select(
        "pdf_url", "request_url", "fetched_at",
        F.coalesce(F.col("_fetched"), F.lit("Failed")).alias("dl_status"),
        "scrape_status", "num_pages", "is_fillable", "text")
    snapshot = fresh if same is None else fresh.unionByName(same.select(*INCREMENTAL_COLUMNS))
    return write_next(snapshot.select(*INCREMENTAL_COLUMNS), table_path)
