"""Downloading a link queue politely, once, and for good.

Every host gets one request at a time, in the order in which its links were
queued; a link that fails goes to the end of its host's queue until it has had
three requests.  Answers are kept in a table that grows by parts, which is also
the state of the queue: a run that was stopped goes on after its last complete
part, and a later run requests only what was never answered well.

``ask`` makes the requests.  It takes rows of request_url, host, place (order
within the host) and request (1 for a link's first), and returns request_url,
http_status and content for each.  :func:`from_network` asks the hosts
themselves, :func:`from_log` an earlier fetch log.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import urls
from quire.operators import pdf
from quire.operators.fetch import rows_of
from quire.operators.ids import dense_ids
from quire.session import saved
from quire.sources.versions import next_part, read_parts, write_part

MAX_REQUESTS = 3
#: Requests that a host gets before answers are made lasting; a stopped run repeats at most so many a host.
TURNS_AT_ONCE = 10_000

Ask = Callable[[DataFrame], DataFrame]


def from_network(requests: DataFrame, **options) -> DataFrame:
    """Ask the hosts; each host's requests run one after another in one task."""
    from quire.sources.http import download
    return download(requests, salt=1, **options).select(F.col("pdf_url").alias("request_url"), "http_status", "content")


def from_log(fetches: DataFrame) -> Ask:
    """Answer a link's nth request by its nth fetch in the log, or its last one; unknown links can't be reached."""
    by_time = Window.partitionBy("pdf_url").orderBy("fetched_at")
    numbered = fetches.select("pdf_url", "fetched_at").distinct().withColumn("n", F.row_number().over(by_time))

    def ask(requests: DataFrame) -> DataFrame:
        met = requests.select("request_url", "request").join(numbered, F.col("request_url") == F.col("pdf_url")).where("n <= request")
        chosen = met.groupBy("pdf_url").agg(F.max("fetched_at").alias("fetched_at"))
        found = rows_of(fetches, chosen).select(F.col("pdf_url").alias("request_url"), "http_status", "content")
        return requests.select("request_url").join(found, "request_url", "left")

    return ask


def _good() -> F.Column:
    return F.coalesce((F.col("http_status") == 200) & F.col("content").isNotNull(), F.lit(False))


def queued_requests(links: DataFrame) -> DataFrame:
    """``request_url, host, first_seq`` of the http(s) PDF links in a queue."""
    asked = links.where(urls.is_http_pdf_link("pdf_url")).select("seq", urls.escape_url("pdf_url").alias("request_url"))
    return asked.groupBy("request_url").agg(F.min("seq").alias("first_seq")).withColumn("host", urls.url_host("request_url"))


def download_queue(links: DataFrame, ask: Ask, store_path: str, turns_at_once: int = TURNS_AT_ONCE) -> DataFrame:
    """Download all queued PDF links into the table at ``store_path``; returns the state of each.

    Columns: request_url, host, n_requests, last_turn (a host's requests are
    numbered from 0), dl_status.  The table holds every answer with its bytes.
    """
    spark = links.sparkSession
    queue = saved(queued_requests(links), "download_queue")
    while True:
        answers = read_parts(spark, store_path)
        if answers is None:
            waiting, turns = queue.withColumns({"n_requests": F.lit(0), "last_turn": F.lit(-1).cast("long")}), None
        else:
            state = _state(answers)
            waiting = (queue.join(state.drop("host"), "request_url", "left").where(f"NOT coalesce(good, false) AND coalesce(n_requests, 0) < {MAX_REQUESTS}")
                       .withColumns({"n_requests": F.coalesce("n_requests", F.lit(0)), "last_turn": F.coalesce("last_turn", F.lit(-1).cast("long"))}))
            turns = answers.groupBy("host").agg((F.max("turn") + 1).alias("next_turn"))
        # Links that failed stand behind all that had fewer requests, so the queue moves in rounds.
        least = waiting.agg(F.min("n_requests")).first()[0]
        if least is None:
            break
        order = dense_ids(waiting.where(F.col("n_requests") == least), ["host", "last_turn", "first_seq", "request_url"], "id")
        order = order.join(order.groupBy("host").agg(F.min("id").alias("first_id")), "host").withColumn("place", F.col("id") - F.col("first_id"))
        order = order.join(turns, "host", "left") if turns is not None else order.withColumn("next_turn", F.lit(0).cast("long"))
        asked = saved(order.where(F.col("place") < turns_at_once).select(
            "request_url", "host", "place", (F.col("n_requests") + 1).alias("request"), (F.coalesce("next_turn", F.lit(0)) + F.col("place")).alias("turn")), "requests")
        answered = ask(asked).withColumn("content", F.when(_good(), F.col("content")))
        write_part(asked.join(answered, "request_url", "left").select("request_url", "host", "request", "turn", "http_status", "content", _good().alias("good")),
                   store_path, next_part(spark, store_path))
    if answers is None:
        return queue.selectExpr("request_url", "host", "0 AS n_requests", "cast(null AS long) AS last_turn", "'Failed' AS dl_status")
    return (_state(answers).join(queue, "request_url", "left_semi")
            .select("request_url", "host", "n_requests", "last_turn", F.when(F.col("good"), "Success").otherwise("Failed").alias("dl_status")))


def _state(answers: DataFrame) -> DataFrame:
    return answers.groupBy("request_url").agg(F.first("host").alias("host"), F.max("request").cast("int").alias("n_requests"),
                                              F.max("turn").alias("last_turn"), F.bool_or("good").alias("good"))


# ---------------------------------------------------------------- downloads kept as files

def keep_files(answers: DataFrame, folder: str) -> DataFrame:
    """Write each ``content`` under ``folder`` as a file of its own; returns request_url, http_status, good and stored_path.

    A file is named after its URL and lies in a folder named by the URL's
    digest, so equal names don't meet.  A task that is run again writes the
    same bytes to the same place.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs
        store, top = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        for batch in batches:
            paths = []
            for url, name, content in zip(*(batch.column(c).to_pylist() for c in ("request_url", "name", "content"))):
                if content is None:
                    paths.append(None)
                    continue
                place = f"{hashlib.sha256(url.encode()).hexdigest()}/{name or 'document'}"
                store.create_dir(f"{top}/{place.split('/')[0]}", recursive=True)
                with store.open_output_stream(f"{top}/{place}") as file:
                    file.write(content)
                paths.append(f"{folder}/{place}")
            yield pa.record_batch([*(batch.column(c) for c in ("request_url", "http_status", "good")), pa.array(paths, pa.string())],
                                  ["request_url", "http_status", "good", "stored_path"])

    rows = answers.select("request_url", F.right(urls.url_file_name("request_url"), F.lit(60)).alias("name"), "http_status", _good().alias("good"),
                          F.when(_good(), F.col("content")).alias("content"))
    return rows.mapInArrow(write, "request_url string, http_status int, good boolean, stored_path string")


def download_and_scrape(links: DataFrame, ask: Ask, store_path: str) -> DataFrame:
    """Download every queued PDF link once, keep the files under ``store_path``, and scrape the kept files.

    One row per request URL: dl_status, stored_path, and for successful
    downloads scrape_status, num_pages, is_fillable and text, over all pages.
    A later run requests only links that aren't held yet.
    """
    spark = links.sparkSession
    wanted = links.where(urls.is_pdf_url("pdf_url")).select(urls.escape_url("pdf_url").alias("request_url")).distinct()
    held = read_parts(spark, f"{store_path}/downloads")
    todo = wanted if held is None else wanted.join(held.where("good"), "request_url", "left_anti")
    todo = saved(todo.withColumns({"host": urls.url_host("request_url"), "place": F.lit(0), "request": F.lit(1)}), "requests")
    if held is None or not todo.isEmpty():
        write_part(keep_files(ask(todo), f"{store_path}/files"), f"{store_path}/downloads", next_part(spark, f"{store_path}/downloads"))
        held = read_parts(spark, f"{store_path}/downloads")
    latest = held.groupBy("request_url").agg(F.max_by("stored_path", F.struct("good", "part")).alias("stored_path"))
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{store_path}/files")
             .select(F.regexp_extract("path", "/([0-9a-f]{64})/[^/]*$", 1).alias("pdf_url"), "content")
             if not latest.where("stored_path IS NOT NULL").isEmpty() else spark.createDataFrame([], "pdf_url string, content binary"))
    ok = F.col("readable") & F.col("text_ok")
    read = pdf.decode_pdfs(files).select(
        F.col("pdf_url").alias("digest"), F.when(ok, "Success").otherwise("Failed").alias("scrape_status"),
        F.when(F.col("readable"), F.col("declared_pages")).alias("num_pages"), pdf.fillable_verdict(0).alias("is_fillable"),
        F.when(ok, pdf.joined_text(F.col("pages"))).alias("text"))
    kept = F.col("stored_path").isNotNull()
    # Spark's reader passes over empty files, which can't be scraped either.
    return (wanted.join(latest, "request_url", "left").withColumn("digest", F.when(kept, F.sha2("request_url", 256))).join(read, "digest", "left")
            .select("request_url", F.when(kept, "Success").otherwise("Failed").alias("dl_status"), "stored_path",
                    F.when(kept, F.coalesce("scrape_status", F.lit("Failed"))).alias("scrape_status"), "num_pages",
                    F.when(kept, F.coalesce("is_fillable", F.lit(pdf.CHECK_FAILED))).alias("is_fillable"), "text"))
