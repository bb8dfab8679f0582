"""Structured Streaming jobs over a growing link queue and scraped-text table.

Sources are file streams with a declared schema.  Every job keeps its
progress and state in a checkpoint folder, so a stopped job restarts where
it left off.  Sinks are idempotent: either Spark's exactly-once file sink,
or ``foreachBatch`` writing one part per ``batch_id``, so a replayed batch
gives the same rows.  The
``run_until_drained`` helper uses ``trigger(availableNow=True)``: it
processes everything present at start, then stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from quire.functions import text as T
from quire.functions import urls
from quire.operators.ids import dense_ids
from quire.schemas import DOC_TEXTS, LINK_QUEUE, SCRAPE_RECORD
from quire.sources.versions import next_part, read_parts, write_part


def stream_table(spark: SparkSession, root: str, name: str, schema: StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``root`` (``name.parquet`` or ``name/*.parquet``)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("pathGlobFilter", "*.parquet").parquet(f"{root.rstrip('/')}/{name}{{.parquet,}}")


def stream_links(spark, root, files_per_batch=None) -> DataFrame:
    return stream_table(spark, root, "link_queue", LINK_QUEUE, files_per_batch)


def run_until_drained(writer) -> None:
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()


def _batch_dir(out: str, batch_id: int) -> str:
    return f"{out}/batch_id={batch_id}"


# ---------------------------------------------------------------- exactly-once delivery

def stream_dedupe_links(links: DataFrame, out: str, checkpoint: str) -> None:
    """Deliver each arrival (``seq``) once, across batches and restarts.

    The set of seen seqs lives in the checkpointed state store; the file
    sink commits each batch exactly once.
    """
    deduped = links.dropDuplicates(["seq"])
    run_until_drained(deduped.writeStream.format("parquet").option("path", out)
                      .option("checkpointLocation", checkpoint).outputMode("append"))


FIRST_SEEN = "pdf_url string, first_seq long, first_queued_at timestamp"


def stream_new_urls(links: DataFrame, out: str, checkpoint: str) -> None:
    """Emit each PDF URL the first time it is queued; read with :func:`new_urls_result`.

    Each input partition first keeps only its earliest arrival per URL (a
    stateless ``mapInPandas``), so a URL queued very often reaches the
    shuffle as at most one row per partition.  ``applyInPandasWithState``
    then keeps each URL's smallest seq in the checkpointed state store.  A URL
    is emitted in the batch where it is first seen, and once more only if an
    earlier arrival of it comes late.  The file sink commits each batch
    exactly once.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout
    from quire.session import ship_package
    ship_package(links.sparkSession)

    def earliest_per_partition(frames):
        import pandas as pd
        for pdf in frames:
            pdf = pdf[pdf["pdf_url"].notna() & pdf["pdf_url"].str.contains(".pdf", regex=False)]
            if len(pdf):
                yield (pdf.sort_values("seq").drop_duplicates("pdf_url")
                          .rename(columns={"seq": "first_seq", "queued_at": "first_queued_at"})
                          [["pdf_url", "first_seq", "first_queued_at"]])
            else:
                yield pd.DataFrame({"pdf_url": pd.Series(dtype="object"),
                                    "first_seq": pd.Series(dtype="int64"),
                                    "first_queued_at": pd.Series(dtype="datetime64[us, UTC]")})

    def emit_first(key, frames, state):
        import pandas as pd
        best = None
        for pdf in frames:
            row = pdf.loc[pdf["first_seq"].idxmin()]
            if best is None or row["first_seq"] < best["first_seq"]:
                best = row
        if best is None or state.exists and state.get[0] <= best["first_seq"]:
            return
        state.update((int(best["first_seq"]),))
        yield pd.DataFrame({"pdf_url": [key[0]], "first_seq": [int(best["first_seq"])],
                            "first_queued_at": [best["first_queued_at"]]})

    firsts = (links.select("seq", "queued_at", "pdf_url").mapInPandas(earliest_per_partition, FIRST_SEEN)
                   .groupBy("pdf_url")
                   .applyInPandasWithState(emit_first, FIRST_SEEN, "seq long", "append",
                                           GroupStateTimeout.NoTimeout))
    run_until_drained(firsts.writeStream.format("parquet").option("path", out)
                      .option("checkpointLocation", checkpoint).outputMode("append"))


def new_urls_result(spark, out: str) -> DataFrame:
    """Each URL's first arrival, late ones taken into account."""
    rows = spark.read.schema(FIRST_SEEN).parquet(out)
    first = rows.groupBy("pdf_url").agg(F.min(F.struct("first_seq", "first_queued_at")).alias("first"))
    return first.select("pdf_url", "first.first_seq", "first.first_queued_at")


def stream_links_per_referrer(links: DataFrame, out: str, checkpoint: str) -> None:
    """Running counts per referring page and UTC queue day.

    Two stateful streams share the source: arrivals deduplicated by
    ``seq`` and counted per key, and distinct PDF URLs per key.  Each keeps
    its state in its own checkpoint and writes its complete, current counts
    per batch; :func:`links_per_referrer_result` joins the two tables.
    """
    keyed = links.withColumn("day", T.utc_date("queued_at"))
    arrivals = (keyed.dropDuplicates(["seq"]).groupBy("from_page", "day")
                     .agg(F.count(F.lit(1)).alias("n_links")))
    distinct_urls = (keyed.where(urls.is_pdf_url("pdf_url"))
                          .dropDuplicates(["from_page", "day", "pdf_url"])
                          .groupBy("from_page", "day").agg(F.count(F.lit(1)).alias("n_pdf_urls")))
    for name, agg in (("links", arrivals), ("urls", distinct_urls)):
        target = f"{out}/{name}"

        def write(df, _batch_id, target=target):
            df.write.mode("overwrite").parquet(target)

        run_until_drained(agg.writeStream.outputMode("complete").foreachBatch(write)
                          .option("checkpointLocation", f"{checkpoint}/{name}"))


def links_per_referrer_result(spark, out: str) -> DataFrame:
    a, b = (spark.read.parquet(f"{out}/{name}") for name in ("links", "urls"))
    joined = a.join(b, [a.from_page.eqNullSafe(b.from_page), a.day == b.day], "left")
    return joined.select(a.from_page, a.day, a.n_links,
                         F.coalesce(b.n_pdf_urls, F.lit(0)).cast("long").alias("n_pdf_urls"))


# ---------------------------------------------------------------- scraping and vectors

def scrape_stream(links: DataFrame, read_fetches: Callable[[], DataFrame], out: str, checkpoint: str,
                  maxpages: int = 5) -> None:
    """Scrape arrivals continuously; read with :func:`scrape_stream_result`.

    Repeated deliveries of a seq are dropped by the checkpointed state store
    (``dropDuplicates``), across batches and restarts.  Each batch reads the
    fetch log anew, so it sees downloads made since the stream began.  Its
    records become one part of the table, numbered on from the parts before.
    A batch that is replayed after its part was written changes nothing.
    """
    from quire.plans.scrape import scrape_records

    def per_batch(df: DataFrame, batch_id: int):
        earlier = read_parts(df.sparkSession, out, before=batch_id)
        df = df.persist()                                    # numbering and scraping both read the batch
        records = scrape_records(df, read_fetches(), maxpages=maxpages)
        write_part(records.withColumn("pdf_id", F.col("pdf_id") + (earlier.count() if earlier is not None else 0)), out, batch_id)
        df.unpersist()

    deduped = links.dropDuplicates(["seq"])
    run_until_drained(deduped.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint))


def scrape_stream_result(spark, out: str) -> DataFrame:
    """All records so far; ``pdf_id`` numbers them in the order in which they were taken, for good."""
    return _parts_or_nothing(spark, out).drop("part")


def _parts_or_nothing(spark: SparkSession, out: str) -> DataFrame:
    rows = read_parts(spark, out)
    schema = StructType([StructField("seq", LongType()), *SCRAPE_RECORD.fields, StructField("part", IntegerType())])
    return rows if rows is not None else spark.createDataFrame([], schema)


def keep_arrivals(links: DataFrame, out: str, checkpoint: str) -> None:
    """Move new arrivals of the stream into a lasting queue, each once, with its ``place`` in it from 0 on."""
    def per_batch(df: DataFrame, batch_id: int):
        earlier = read_parts(df.sparkSession, out, before=batch_id)
        df = df.persist()                                    # ordering reads the batch twice
        places = dense_ids(df, ["seq"], "place")
        write_part(places.withColumn("place", F.col("place") + (earlier.count() if earlier is not None else 0)), out, batch_id)
        df.unpersist()

    run_until_drained(links.dropDuplicates(["seq"]).writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint))


def scrape_in_runs(links: DataFrame, read_fetches: Callable[[], DataFrame], out: str, checkpoint: str,
                   to_scrape: int, max_runs: int | None = None, **pages) -> None:
    """Scrape a growing queue in runs of at most ``to_scrape`` arrivals; read with :func:`scrape_runs_result`.

    A run takes the next arrivals by their place in the queue and leaves the
    rest to later runs, or to a later call if ``max_runs`` is reached first.
    Which arrivals it takes follows from the records that complete runs have
    written, so a run that was stopped is done again with the same ones.
    ``pages`` chooses pages as in :func:`quire.plans.scrape.scrape_records`.
    """
    from quire.plans.scrape import scrape_records

    if to_scrape < 1:
        return
    spark = links.sparkSession
    keep_arrivals(links, f"{out}/queue", checkpoint)
    queue = read_parts(spark, f"{out}/queue")
    runs = 0
    while queue is not None and (max_runs is None or runs < max_runs):
        done = read_parts(spark, f"{out}/records")
        first = done.count() if done is not None else 0
        taken = queue.where((F.col("place") >= first) & (F.col("place") < first + to_scrape))
        if taken.isEmpty():
            break
        write_part(scrape_records(taken, read_fetches(), **pages), f"{out}/records", next_part(spark, f"{out}/records"))
        runs += 1


def scrape_runs_result(spark, out: str) -> DataFrame:
    """All records so far, with the number of the ``run`` that took each."""
    return _parts_or_nothing(spark, f"{out}/records").withColumnRenamed("part", "run")


def stream_count_vectors(docs: DataFrame, vocab: DataFrame, out: str, checkpoint: str) -> None:
    """Count vectors of arriving documents against a saved vocabulary.

    Documents are independent, so each batch is vectorised on its own with
    the vocabulary table joined in; nothing is kept in state.
    """
    def per_batch(df: DataFrame, batch_id: int):
        toks = df.select("doc_id", F.explode_outer(T.tokenize(F.col("text"))).alias("term")).where("term IS NOT NULL")
        counts = toks.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("count"))
        vec = counts.join(vocab.select("term", "term_id"), "term").select("doc_id", "term_id", "count")
        vec.write.mode("overwrite").parquet(_batch_dir(out, batch_id))

    run_until_drained(docs.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint))


def stream_docs(spark, root, files_per_batch=None) -> DataFrame:
    return stream_table(spark, root, "doc_texts", DOC_TEXTS, files_per_batch)


def read_output(spark, out: str) -> DataFrame:
    """Everything a foreachBatch job has written, without the batch column."""
    df = spark.read.option("basePath", out).parquet(out)
    return df.drop("batch_id") if "batch_id" in df.columns else df


def _stream_vectors_sql() -> str:
    from quire.operators.text import TOKENS_SQL
    return f"""
        WITH t AS ({TOKENS_SQL}),
             fit AS (SELECT DISTINCT token AS term FROM t JOIN doc_texts d USING (doc_id)
                     WHERE length(token) >= 2 AND d.scraped_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'),
             v AS (SELECT term, CAST(row_number() OVER (ORDER BY term COLLATE "C") - 1 AS INTEGER) AS term_id
                   FROM fit)
        SELECT doc_id, term_id, count(*) AS count FROM t JOIN v ON t.token = v.term GROUP BY ALL"""


# DuckDB statements of the drained results of the stream jobs over the whole table.
ORACLE_SQL = {
    "stream_count_vectors": _stream_vectors_sql(),
    "stream_dedupe_links": "SELECT DISTINCT seq, queued_at, from_page, pdf_url, crawler FROM link_queue",
    "stream_new_urls": """
        SELECT pdf_url, min(seq) AS first_seq, arg_min(queued_at, seq) AS first_queued_at
        FROM link_queue WHERE contains(pdf_url, '.pdf') GROUP BY pdf_url""",
    "stream_links_per_referrer": """
        SELECT from_page, CAST(queued_at AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT seq) AS n_links,
               count(DISTINCT CASE WHEN contains(pdf_url, '.pdf') THEN pdf_url END) AS n_pdf_urls
        FROM link_queue GROUP BY ALL""",
}
