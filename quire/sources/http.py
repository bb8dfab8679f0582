"""Downloading PDF links into a table of bodies (the fetch step of a live crawl).

A ``mapInArrow`` stage fetches each distinct request URL once.  Links are
spread over tasks by host plus a small salt, which bounds how many requests
one site receives at a time while keeping every core busy.  Each fetch has a
socket timeout and a size cap, and only ``http``/``https`` URLs are fetched:
crawled links are untrusted, and ``file:`` would read executor disks.  With
``mirror`` set, bodies are read from ``<mirror>/<url_file_name>`` instead of
the network (for replaying a stored crawl).

The result has the fetch-log shape (``pdf_url, fetched_at, http_status,
content``) plus ``dl_status`` and ``error``, so it can be appended to a fetch
log and fed to the scrape plans.  Write it out before further use: fetching
has side effects, and Spark recomputes lineage on retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, StringType, StructField, StructType,
                               TimestampType)

from quire.functions import urls
from quire.session import ship_package

FETCHED = StructType([
    StructField("pdf_url", StringType()), StructField("fetched_at", TimestampType()),
    StructField("http_status", IntegerType()), StructField("content", BinaryType()),
    StructField("dl_status", StringType()), StructField("error", StringType()),
])


def fetch_one(url: str, timeout: float, max_bytes: int, mirror: str | None, file_name: str | None):
    """``(http_status, content, dl_status, error)`` for one request URL."""
    import os
    import urllib.error
    import urllib.request
    if mirror is not None:
        path = os.path.join(mirror, file_name or "")
        if not file_name or not os.path.isfile(path):
            return 404, None, "Failed", "not in mirror"
        with open(path, "rb") as f:
            body = f.read(max_bytes + 1)
        if len(body) > max_bytes:
            return 200, None, "Failed", "body exceeds size limit"
        return 200, body, "Success", None
    if not (url.startswith("http://") or url.startswith("https://")):
        return None, None, "Failed", "scheme not allowed"
    try:
        req = urllib.request.Request(url, headers={"User-Agent": "quire-fetch"})
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            body = resp.read(max_bytes + 1)
            status = getattr(resp, "status", 200)
        if len(body) > max_bytes:
            return status, None, "Failed", "body exceeds size limit"
        return status, body, ("Success" if status == 200 else "Failed"), None
    except urllib.error.HTTPError as exc:
        return exc.code, None, "Failed", f"HTTP {exc.code}"
    except Exception as exc:  # network errors of every kind become a failed row
        return None, None, "Failed", f"{type(exc).__name__}: {exc}"[:200]


def download(requests: DataFrame, url_col: str = "request_url", timeout: float = 20.0,
             max_bytes: int = 64 << 20, mirror: str | None = None, salt: int = 4,
             partitions: int | None = None) -> DataFrame:
    """Fetch each distinct URL of ``url_col`` once; one fetch-log row per URL."""
    spark = requests.sparkSession
    ship_package(spark)
    n = partitions or spark.sparkContext.defaultParallelism
    todo = (requests.select(F.col(url_col).alias("u")).where(F.col("u").isNotNull()).distinct()
                    .withColumn("_host", urls.url_host(F.col("u")))
                    .withColumn("_salt", F.pmod(F.xxhash64("u"), F.lit(salt)))
                    .withColumn("_file", urls.url_file_name(F.col("u")))
                    .repartition(n, "_host", "_salt"))

    def run(batches):
        import datetime as dt

        import pyarrow as pa
        from quire.sources.http import fetch_one
        for batch in batches:
            us = batch.column("u").to_pylist()
            files = batch.column("_file").to_pylist()
            out = {k: [] for k in ("pdf_url", "fetched_at", "http_status", "content", "dl_status", "error")}
            for u, fn in zip(us, files):
                status, body, dl, err = fetch_one(u, timeout, max_bytes, mirror, fn)
                out["pdf_url"].append(u)
                out["fetched_at"].append(dt.datetime.now(dt.timezone.utc))
                out["http_status"].append(status)
                out["content"].append(body)
                out["dl_status"].append(dl)
                out["error"].append(err)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["pdf_url"], pa.string()), pa.array(out["fetched_at"], pa.timestamp("us", tz="UTC")),
                 pa.array(out["http_status"], pa.int32()), pa.array(out["content"], pa.binary()),
                 pa.array(out["dl_status"], pa.string()), pa.array(out["error"], pa.string())],
                names=list(out))

    return todo.mapInArrow(run, FETCHED)
