"""Operators over the link queue: dedupe, ids, caps, labels and fetch planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import urls
from quire.operators.ids import dense_ids


def dedupe_link_queue(links: DataFrame) -> DataFrame:
    """One row per arrival (``seq``); repeated deliveries of a seq are identical copies.

    ``dropDuplicates`` on the key aggregates partially before the shuffle, so
    a hot referrer or URL does not concentrate work: the key is the arrival,
    which is unique after the merge.
    """
    return links.dropDuplicates(["seq"])


def assign_pdf_ids(links: DataFrame) -> DataFrame:
    """Dense 0-based ``pdf_id`` in arrival order over distinct arrivals."""
    return dense_ids(dedupe_link_queue(links), ["seq"], "pdf_id")


def limit_links(links: DataFrame, to_scrape: int) -> DataFrame:
    """The ``to_scrape`` earliest distinct arrivals; 0 gives none.

    Arrivals get dense ids from range partitions, so no task sorts or merges
    them all, however large the cap.
    """
    numbered = dense_ids(dedupe_link_queue(links), ["seq"], "_rank")
    return numbered.where(F.col("_rank") < max(to_scrape, 0)).drop("_rank")


def label_pdf_links(links: DataFrame) -> DataFrame:
    return dedupe_link_queue(links).select("seq", "pdf_url", urls.is_pdf_url("pdf_url").alias("is_pdf"))


def escape_urls(links: DataFrame) -> DataFrame:
    return (links.select("pdf_url").where(F.col("pdf_url").isNotNull()).distinct()
                 .select("pdf_url", urls.escape_url("pdf_url").alias("request_url")))


def url_file_names(links: DataFrame) -> DataFrame:
    return (links.select("pdf_url").where(F.col("pdf_url").isNotNull()).distinct()
                 .select("pdf_url", urls.url_file_name("pdf_url").alias("file_name")))


def links_per_host(links: DataFrame) -> DataFrame:
    """Per host: PDF link arrivals and distinct PDF URLs, to plan fetch load."""
    pdf = (dedupe_link_queue(links).where(urls.is_http_pdf_link("pdf_url"))
           .select("seq", "pdf_url", urls.url_host("pdf_url").alias("host")))
    # Distinct (host, url) first so the count of distinct URLs is a plain count
    # after a partially aggregated shuffle, not one giant set per hot host.
    per_url = pdf.groupBy("host", "pdf_url").agg(F.count(F.lit(1)).alias("n"))
    return per_url.groupBy("host").agg(F.sum("n").cast("long").alias("n_arrivals"),
                                       F.count(F.lit(1)).alias("n_urls"))


def approx_distinct_urls_per_host(links: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct PDF URLs per host (mergeable sketches)."""
    pdf = (dedupe_link_queue(links).where(urls.is_http_pdf_link("pdf_url"))
           .select("seq", "pdf_url", urls.url_host("pdf_url").alias("host")))
    return pdf.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_arrivals"),
        F.approx_count_distinct("pdf_url", rsd).cast("double").alias("n_urls_est"))


def time_labels(links: DataFrame) -> DataFrame:
    from quire.functions.text import time_label
    return dedupe_link_queue(links).select(
        "seq", time_label("queued_at").alias("label"),
        time_label("queued_at", extended=True).alias("label_extended"))


def new_links_since(links_df: DataFrame, seen_urls: DataFrame) -> DataFrame:
    """Distinct queued PDF URLs never seen before (exact comparison)."""
    arrivals = dedupe_link_queue(links_df).where(urls.is_pdf_url("pdf_url"))
    per_url = arrivals.groupBy("pdf_url").agg(F.min("seq").alias("first_seq"),
                                              F.count(F.lit(1)).alias("n_arrivals"))
    seen = seen_urls.where(F.col("pdf_url").isNotNull()).select("pdf_url").distinct()
    return per_url.join(seen, "pdf_url", "left_anti")


# DuckDB statements of what the link-queue jobs return, over the same tables
# registered as views; tests compare each job with its statement.
ORACLE_SQL = {
    "read_links": "SELECT seq, from_page, pdf_url FROM link_queue",
    "dedupe_link_queue": "SELECT DISTINCT seq, queued_at, from_page, pdf_url, crawler FROM link_queue",
    "assign_pdf_ids": """
        SELECT seq, CAST(dense_rank() OVER (ORDER BY seq) - 1 AS BIGINT) AS pdf_id, pdf_url
        FROM (SELECT DISTINCT seq, pdf_url FROM link_queue)""",
    "limit_links": """
        SELECT seq, from_page, pdf_url FROM (SELECT DISTINCT seq, from_page, pdf_url FROM link_queue)
        ORDER BY seq LIMIT 1000""",
    "is_pdf_url": """
        SELECT DISTINCT seq, pdf_url, contains(pdf_url, '.pdf') AS is_pdf FROM link_queue""",
    "escape_url": """
        SELECT DISTINCT pdf_url, replace(pdf_url, ' ', '%20') AS request_url
        FROM link_queue WHERE pdf_url IS NOT NULL""",
    "url_file_name": """
        SELECT pdf_url, replace(regexp_extract(regexp_replace(replace(pdf_url, ' ', '%20'),
                   '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*|[?#].*$', '', 'g'), '([^/;]*)[^/]*$', 1),
                   '%20', '_') AS file_name
        FROM (SELECT DISTINCT pdf_url FROM link_queue WHERE pdf_url IS NOT NULL)""",
    "links_per_host": """
        SELECT lower(regexp_extract(pdf_url, '^[A-Za-z]+://([^/?#]*)', 1)) AS host,
               count(*) AS n_arrivals, count(DISTINCT pdf_url) AS n_urls
        FROM (SELECT DISTINCT seq, pdf_url FROM link_queue)
        WHERE contains(pdf_url, '.pdf') AND (starts_with(pdf_url, 'http://') OR starts_with(pdf_url, 'https://'))
        GROUP BY 1""",
    "time_label": """
        SELECT seq,
               concat_ws('_', month(queued_at), day(queued_at), hour(queued_at), minute(queued_at)) AS label,
               concat_ws('_', month(queued_at), day(queued_at), hour(queued_at), minute(queued_at),
                         second(queued_at), microsecond(queued_at) % 1000000) AS label_extended
        FROM (SELECT DISTINCT seq, queued_at FROM link_queue)""",
}
