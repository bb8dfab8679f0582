"""Operators over the fetch log: current copies, fetch lookups, archive, checks.

The fetch log (``pdf_fetches``) records every download attempt with its
body.  The *current copy* of a URL is its row with the latest
``fetched_at``; rows equal in ``(pdf_url, fetched_at)`` are identical copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import urls
from quire.operators.links import dedupe_link_queue
from quire.session import saved
from quire.sources.versions import next_part, read_parts, write_part


def rows_of(fetches: DataFrame, latest: DataFrame) -> DataFrame:
    """The fetch-log row of each ``(pdf_url, fetched_at)`` in ``latest``, a table with one row a URL.

    Both sides meet by URL alone, so bodies stay where they are while the
    list is small enough to broadcast, and move once when it isn't.
    """
    wanted = latest.select("pdf_url", F.col("fetched_at").alias("_latest"))
    return (fetches.join(wanted, "pdf_url").where(F.col("fetched_at") == F.col("_latest"))
                   .select(*fetches.columns).dropDuplicates(["pdf_url"]))


def latest_fetches(fetches: DataFrame) -> DataFrame:
    """``(pdf_url, fetched_at)`` of each URL's latest fetch, from these two columns alone."""
    return fetches.groupBy("pdf_url").agg(F.max("fetched_at").alias("fetched_at"))


def current_copies(fetches: DataFrame) -> DataFrame:
    """One row per ``pdf_url``: its latest fetch, whatever its status."""
    return rows_of(fetches, latest_fetches(fetches))


def good_current_copies(fetches: DataFrame) -> DataFrame:
    """Current copies that are status 200 with a body (the stored documents)."""
    return current_copies(fetches).where((F.col("http_status") == 200) & F.col("content").isNotNull())


def fetch_status() -> F.Column:
    """``Failed`` unless the looked-up fetch is status 200 with a body."""
    return (F.when(F.col("http_status").isNull() | (F.col("http_status") != 200)
                   | F.col("content").isNull(), F.lit("Failed"))
             .otherwise(F.lit("Success")))


def fetch_requests(requests: DataFrame, fetches: DataFrame) -> DataFrame:
    """Look up each distinct ``request_url`` in the fetch log.

    Returns ``request_url, dl_status, content, fetched_at, http_status``.
    ``Failed`` when never fetched, not status 200 or without a body;
    ``Success`` otherwise, even for bytes that are not a PDF.
    """
    requests = requests.select("request_url").distinct()
    latest = latest_fetches(fetches).join(requests.select(F.col("request_url").alias("pdf_url")), "pdf_url", "left_semi")
    found = rows_of(fetches, latest).withColumnRenamed("pdf_url", "request_url")
    got = requests.join(found, "request_url", "left")
    return got.select("request_url", fetch_status().alias("dl_status"),
                      F.when(fetch_status() == "Success", F.col("content")).alias("content"),
                      "fetched_at", "http_status")


def link_status(url) -> F.Column:
    """Status decided before any lookup: Error (NULL URL) or Not a PDF."""
    u = F.col(url) if isinstance(url, str) else url
    return F.when(u.isNull(), F.lit("Error")).when(~urls.is_pdf_url(u), F.lit("Not a PDF"))


def fetch_pdfs(links: DataFrame, fetches: DataFrame, store_path: str | None = None) -> DataFrame:
    """Fetch the document behind every arrival's PDF link.

    Each distinct request URL is looked up once; arrivals join the result.
    With ``store_path`` the fetched bytes are written once and read back, so
    retries and later stages never fetch again.
    """
    arrivals = (dedupe_link_queue(links)
                .select("seq", "pdf_url", urls.escape_url("pdf_url").alias("request_url"),
                        link_status("pdf_url").alias("_pre")))
    wanted = arrivals.where(F.col("_pre").isNull()).select("request_url")
    fetched = fetch_requests(wanted, fetches).select("request_url", "dl_status", "content")
    if store_path:
        fetched.write.mode("overwrite").parquet(store_path)
        fetched = fetches.sparkSession.read.parquet(store_path)
    joined = arrivals.join(fetched.withColumnRenamed("dl_status", "_fetched"), "request_url", "left")
    return joined.select(
        "seq", "pdf_url", "request_url",
        F.coalesce(F.col("_pre"), F.col("_fetched"), F.lit("Failed")).alias("dl_status"),
        F.when(F.col("_pre").isNull() & (F.col("_fetched") == "Success"), F.col("content")).alias("content"))


def read_pdf_files(fetches: DataFrame) -> DataFrame:
    """Stored documents that are PDF files: one current copy per URL."""
    cur = good_current_copies(fetches)
    return cur.where(F.substring("content", 1, 5) == F.lit(b"%PDF-")).select(
        "pdf_url", "fetched_at", F.length("content").cast("long").alias("n_bytes"), "content")


def read_pdf_directory(spark, path: str, glob: str = "*.pdf") -> DataFrame:
    """PDF files already on shared storage, as ``pdf_url, fetched_at, n_bytes, content``."""
    df = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return df.select(F.col("path").alias("pdf_url"), F.col("modificationTime").alias("fetched_at"),
                     F.col("length").alias("n_bytes"), "content")


def body_verdict() -> F.Column:
    """Why a fetch-log row is or is not a usable PDF body (first rule wins)."""
    c = F.col("content")
    # White space may follow %%EOF. The tail shows the end, unless it is all white space.
    def trimmed_end(body):
        return F.rtrim(F.decode(body, "ISO-8859-1"), F.lit(" \t\r\n\f\x00"))

    tail = trimmed_end(F.expr("substring(content, -least(length(content), 1024))"))
    trimmed = F.when(F.length(tail) >= 5, tail).otherwise(trimmed_end(c))
    return (F.when(F.col("http_status") != 200, "http_error")
             .when(c.isNull(), "no_content")
             .when(F.length(c) == 0, "empty")
             .when(F.substring(c, 1, 5) != F.lit(b"%PDF-"), "not_pdf")
             .when(~trimmed.endswith("%%EOF"), "truncated")
             .otherwise("ok"))


def validate_pdf_store(fetches: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Verdict per distinct fetch-log row; non-``ok`` rows go to a quarantine table."""
    # Verdict and size are computed before the dedupe, so only they travel,
    # never the bodies; identical copies have identical verdicts.
    rows = (fetches.select("pdf_url", "fetched_at", "http_status",
                           F.length("content").cast("long").alias("n_bytes"),
                           body_verdict().alias("verdict"))
                   .dropDuplicates(["pdf_url", "fetched_at"]))
    if quarantine_path:
        rows = rows.checkpoint(eager=True)
        rows.where(F.col("verdict") != "ok").write.mode("overwrite").parquet(quarantine_path)
    return rows


def archive_pdfs(fetches: DataFrame, archive_path: str | None = None) -> DataFrame:
    """Upsert good downloads into an archive keyed by URL; latest good fetch wins.

    A later failed fetch never removes a good copy.  The archive grows by
    parts: a run adds only bodies that are newer than what it holds of their
    URL, so a run over unchanged input writes none, and any split of the
    input gives the same archive.  Replaced copies stay in their parts.
    """
    good = fetches.where((F.col("http_status") == 200) & F.col("content").isNotNull())
    newer = latest_fetches(good)
    if archive_path is None:
        return _archive_rows(rows_of(good, newer))
    spark = fetches.sparkSession
    held = read_parts(spark, archive_path)
    if held is not None:
        known = latest_fetches(held).withColumnRenamed("fetched_at", "_held")
        newer = newer.join(known, "pdf_url", "left").where("_held IS NULL OR fetched_at > _held").drop("_held")
    newer = saved(newer, "archive_news")
    if held is None or not newer.isEmpty():
        write_part(_archive_rows(rows_of(good, newer)), archive_path, next_part(spark, archive_path))
        held = read_parts(spark, archive_path)
    return current_copies(held.drop("part"))


def _archive_rows(rows: DataFrame) -> DataFrame:
    return rows.select("pdf_url", urls.url_file_name("pdf_url").alias("file_name"), "fetched_at", "content")


def duplicate_pdf_content(fetches: DataFrame) -> DataFrame:
    """Identical bodies stored under two or more distinct URLs (by SHA-256)."""
    # Hash before the shuffle: only digests travel, never the bodies.
    slim = fetches.select("pdf_url", "fetched_at", "http_status",
                          F.length("content").alias("n_bytes"),
                          F.sha2("content", 256).alias("content_sha256"))
    cur = (current_copies(slim).where((F.col("http_status") == 200) & (F.col("n_bytes") > 0))
                               .select("pdf_url", "content_sha256"))
    return (cur.groupBy("content_sha256")
               .agg(F.count(F.lit(1)).alias("n_urls"),
                    F.array_sort(F.collect_set("pdf_url")).alias("urls"))
               .where(F.col("n_urls") >= 2))


def changed_documents(fetches: DataFrame) -> DataFrame:
    """URLs whose latest good copy differs in bytes from the good copy before it."""
    good = (fetches.where((F.col("http_status") == 200) & F.col("content").isNotNull())
                   .select("pdf_url", "fetched_at", F.length("content").cast("long").alias("n_bytes"),
                           F.sha2("content", 256).alias("digest"))
                   .dropDuplicates(["pdf_url", "fetched_at"]))
    w = Window.partitionBy("pdf_url").orderBy(F.col("fetched_at").desc())
    ranked = good.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    latest = ranked.where("_rn = 1").select("pdf_url", F.col("fetched_at").alias("latest_fetched_at"),
                                            F.col("n_bytes").alias("latest_n_bytes"),
                                            F.col("digest").alias("d1"))
    prev = ranked.where("_rn = 2").select("pdf_url", F.col("fetched_at").alias("previous_fetched_at"),
                                          F.col("n_bytes").alias("previous_n_bytes"),
                                          F.col("digest").alias("d0"))
    return (latest.join(prev, "pdf_url").where(F.col("d0") != F.col("d1"))
                  .select("pdf_url", "previous_fetched_at", "latest_fetched_at",
                          "previous_n_bytes", "latest_n_bytes"))


def fetch_log_summary(fetches: DataFrame) -> DataFrame:
    """Per host and HTTP status: fetches, distinct URLs, bytes kept and refetch ratio.

    Plans refetching: hosts that answer 403/5xx or are refetched often.
    """
    # Bodies are reduced to their length before repeated rows are dropped, so only numbers travel.
    rows = fetches.select(
        F.lower(F.regexp_extract("pdf_url", r"^[A-Za-z]+://([^/?#]*)", 1)).alias("host"),
        "http_status", "pdf_url", "fetched_at", F.length("content").cast("long").alias("n_bytes")).dropDuplicates(["pdf_url", "fetched_at"])
    per_url = rows.groupBy("host", "http_status", "pdf_url").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_bytes").alias("b"))
    return per_url.groupBy("host", "http_status").agg(
        F.sum("n").cast("long").alias("n_fetches"), F.count(F.lit(1)).alias("n_urls"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("n_bytes"),
        (F.sum("n") / F.count(F.lit(1))).alias("fetches_per_url"))


# DuckDB statements of what the fetch-log jobs return (tests compare with them).
_CURRENT_SQL = """
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pdf_url ORDER BY fetched_at DESC) AS rn
                   FROM pdf_fetches) WHERE rn = 1"""
_FETCH_LOOKUP_SQL = f"""
    SELECT pdf_url AS request_url,
           CASE WHEN http_status = 200 AND content IS NOT NULL THEN 'Success' ELSE 'Failed' END AS status,
           CASE WHEN http_status = 200 THEN content END AS body, http_status
    FROM ({_CURRENT_SQL})"""
ORACLE_SQL = {
    "fetch_log_summary": """
        SELECT lower(regexp_extract(pdf_url, '^[A-Za-z]+://([^/?#]*)', 1)) AS host, http_status,
               count(*) AS n_fetches, count(DISTINCT pdf_url) AS n_urls,
               CAST(coalesce(sum(octet_length(content)), 0) AS BIGINT) AS n_bytes,
               count(*) / count(DISTINCT pdf_url) AS fetches_per_url
        FROM (SELECT DISTINCT ON (pdf_url, fetched_at) * FROM pdf_fetches) GROUP BY ALL""",
    "fetch_pdfs": f"""
        WITH a AS (SELECT DISTINCT seq, pdf_url, replace(pdf_url, ' ', '%20') AS request_url FROM link_queue)
        SELECT seq, pdf_url, request_url,
               CASE WHEN pdf_url IS NULL THEN 'Error' WHEN NOT contains(pdf_url, '.pdf') THEN 'Not a PDF'
                    ELSE coalesce(f.status, 'Failed') END AS dl_status,
               CASE WHEN contains(pdf_url, '.pdf') AND f.status = 'Success' THEN f.body END AS content
        FROM a LEFT JOIN ({_FETCH_LOOKUP_SQL}) f USING (request_url)""",
    "retry_failed_links": f"""
        WITH a AS (SELECT DISTINCT seq, pdf_url, replace(pdf_url, ' ', '%20') AS request_url FROM link_queue
                   WHERE contains(pdf_url, '.pdf')),
             s AS (SELECT a.*, coalesce(f.status, 'Failed') AS dl_status, f.http_status
                   FROM a LEFT JOIN ({_FETCH_LOOKUP_SQL}) f USING (request_url))
        SELECT pdf_url, count(*) AS n_arrivals, max(seq) AS last_seq, any_value(http_status) AS last_status
        FROM s GROUP BY pdf_url HAVING bool_or(dl_status = 'Failed')""",
    "archive_pdfs": """
        SELECT pdf_url, replace(regexp_extract(regexp_replace(replace(pdf_url, ' ', '%20'),
                   '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*|[?#].*$', '', 'g'), '([^/;]*)[^/]*$', 1), '%20', '_') AS file_name,
               fetched_at, content
        FROM (SELECT *, row_number() OVER (PARTITION BY pdf_url ORDER BY fetched_at DESC) AS rn
              FROM pdf_fetches WHERE http_status = 200 AND content IS NOT NULL) WHERE rn = 1""",
    "duplicate_pdf_content": f"""
        SELECT sha256(content) AS content_sha256, count(*) AS n_urls, list_sort(list(pdf_url)) AS urls
        FROM ({_CURRENT_SQL}) WHERE http_status = 200 AND octet_length(content) > 0
        GROUP BY 1 HAVING count(*) >= 2""",
    "read_pdf_files": f"""
        SELECT pdf_url, fetched_at, CAST(octet_length(content) AS BIGINT) AS n_bytes, content
        FROM ({_CURRENT_SQL}) WHERE http_status = 200 AND content IS NOT NULL
          AND starts_with(hex(content), '255044462D')""",
    "validate_pdf_store": """
        SELECT pdf_url, fetched_at, http_status, CAST(octet_length(content) AS BIGINT) AS n_bytes,
               CASE WHEN http_status <> 200 THEN 'http_error'
                    WHEN content IS NULL THEN 'no_content'
                    WHEN octet_length(content) = 0 THEN 'empty'
                    WHEN NOT starts_with(hex(content), '255044462D') THEN 'not_pdf'
                    WHEN NOT regexp_matches(hex(content), '^(..)*2525454F46(20|09|0A|0D|0C|00)*$')
                         THEN 'truncated'
                    ELSE 'ok' END AS verdict
        FROM (SELECT DISTINCT ON (pdf_url, fetched_at) * FROM pdf_fetches)""",
    "changed_documents": """
        WITH good AS (SELECT DISTINCT ON (pdf_url, fetched_at) pdf_url, fetched_at,
                             CAST(octet_length(content) AS BIGINT) AS n, md5(content) AS d
                      FROM pdf_fetches WHERE http_status = 200 AND content IS NOT NULL),
             r AS (SELECT *, row_number() OVER (PARTITION BY pdf_url ORDER BY fetched_at DESC) AS rn FROM good)
        SELECT a.pdf_url, b.fetched_at AS previous_fetched_at, a.fetched_at AS latest_fetched_at,
               b.n AS previous_n_bytes, a.n AS latest_n_bytes
        FROM r a JOIN r b ON a.pdf_url = b.pdf_url AND a.rn = 1 AND b.rn = 2 WHERE a.d <> b.d""",
}
