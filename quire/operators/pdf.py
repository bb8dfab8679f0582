"""PDF jobs: a table of bodies becomes page, annotation and document rows.

The only Python stage is :func:`decode_pdfs`, a ``mapInArrow`` that parses
each body once and emits compact, typed columns (page tree, per-page text and
annotations).  Page selection, verdicts, statuses and text assembly are Spark
expressions over those columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire.schemas import DECODED_FIELDS
from quire.session import ship_package

FILLABLE_TYPES = ["Tx", "Ch", "Btn"]
FILLABLE = "Fillable PDF."
NOT_FILLABLE = "Not a fillable PDF."
CHECK_FAILED = "Fillable Check: Failed"
#: Decoded characters that a Python worker gathers before it hands them on; a document, page or annotation counts as DECODED_ROW.
DECODED_GROUP = 1 << 21
DECODED_ROW = 1 << 10


@dataclass(frozen=True)
class TextSpec:
    """Which pages' text to extract: all pages, or a scrape selection."""
    maxpages: int = 0
    base: int = 0
    k: int = 0
    seed: str = "7"
    compat: bool = False


def _arrow_types():
    import pyarrow as pa
    annot = pa.struct([("annot_pos", pa.int32()), ("subtype", pa.string()), ("own_ft", pa.string()),
                       ("field_type", pa.string()), ("array_indirect", pa.bool_()),
                       ("annot_indirect", pa.bool_())])
    page = pa.struct([("page_no", pa.int32()), ("text", pa.string()), ("annots", pa.list_(annot))])
    return page


def decode_pdfs(df: DataFrame, content_col: str = "content", url_col: str = "pdf_url",
                text: TextSpec | str | None = "all", time_limit: float = 20.0,
                min_partitions: int | None = None) -> DataFrame:
    """Parse every body once; drop the bytes and append the decoded columns.

    ``text`` is ``None`` (structure only), ``"all"`` or a :class:`TextSpec`,
    in which case only the selected pages are rendered.  Each body gets
    ``time_limit`` seconds; a damaged or hostile body yields a failed status
    with a reason, never a failed task.

    When the input has fewer partitions than the cluster has cores (a few
    large files), the rows are spread round-robin first so decoding runs in
    parallel; at scale the scan already provides the parallelism and no
    shuffle is added.
    """
    spark = df.sparkSession
    ship_package(spark)
    from quire.operators.parallel import spread
    df = spread(df, min_partitions)
    keep = [f for f in df.schema.fields if f.name != content_col]
    out_schema = StructType(keep + DECODED_FIELDS)
    keep_names = [f.name for f in keep]
    spec = text

    def run(batches):
        import pyarrow as pa
        from quire.functions.pages import select_pages_py
        from quire.functions.pdfreader import read_pdf
        types = {"readable": pa.bool_(), "declared_pages": pa.int32(), "n_pages": pa.int32(), "parse_error": pa.string(),
                 "text_ok": pa.bool_(), "text_error": pa.string(), "pages": pa.list_(_arrow_types())}

        def joined(batch, first, rows):
            arrays = [batch.column(n).slice(first, len(rows)) for n in keep_names]
            arrays += [pa.array([r[c] for r in rows], t) for c, t in types.items()]
            return pa.RecordBatch.from_arrays(arrays, names=keep_names + list(types))

        for batch in batches:
            contents = batch.column(content_col)
            urls = batch.column(url_col) if url_col in batch.schema.names else None
            # Decoded rows leave in small groups, so memory doesn't grow with the batch.
            first, rows, size = 0, [], 0
            for i in range(batch.num_rows):
                if spec is None or spec == "all":
                    tp = spec
                else:
                    tp = (lambda n, u=urls and urls[i].as_py(): select_pages_py(n, u or "", spec.maxpages, spec.base,
                                                                                spec.k, spec.seed, spec.compat))
                r = read_pdf(contents[i].as_py(), text_pages=tp, time_limit=time_limit)
                rows.append({**r, "declared_pages": _int32(r["declared_pages"]), "parse_error": r["error"],
                             "text_ok": r["text_ok"] if r["readable"] else False})
                size += DECODED_ROW + sum(len(page["text"] or "") + DECODED_ROW * (1 + len(page["annots"])) for page in r["pages"] or [])
                if size >= DECODED_GROUP:
                    yield joined(batch, first, rows)
                    first, rows, size = i + 1, [], 0
            if rows:
                yield joined(batch, first, rows)

    return df.mapInArrow(run, out_schema)


def _int32(v):
    if v is None or not isinstance(v, int) or not (-2**31 <= v < 2**31):
        return None
    return v


def latest_decoded(fetches: DataFrame, text: TextSpec | str | None = "all",
                   only_urls: DataFrame | None = None, url_col: str = "pdf_url") -> DataFrame:
    """Each URL's latest fetch-log row (any status), with its body decoded.

    The latest fetch of each wanted URL is found from the narrow columns, and
    only those rows' bodies are read on and decoded.  ``only_urls`` restricts
    the URLs.  Spark chooses the join by the measured size of the list.
    """
    latest = fetches.groupBy("pdf_url").agg(F.max("fetched_at").alias("fetched_at"))
    if only_urls is not None:
        latest = latest.join(only_urls.select(F.col(url_col).alias("pdf_url")), "pdf_url", "left_semi")
    rows = (fetches.select("pdf_url", "fetched_at", "http_status",
                           F.when(F.col("http_status") == 200, F.col("content")).alias("content"),
                           F.col("content").isNotNull().alias("has_body"))
                   .join(latest, ["pdf_url", "fetched_at"], "left_semi"))
    # Rows equal in URL and time are copies of each other.
    return decode_pdfs(rows, text=text).dropDuplicates(["pdf_url"])


def decoded_documents(fetches: DataFrame, text: TextSpec | str | None = "all") -> DataFrame:
    """Decode the stored documents: current copies with status 200 and a body."""
    return (latest_decoded(fetches, text)
            .where((F.col("http_status") == 200) & F.col("has_body"))
            .drop("has_body", "http_status"))


# ---------------------------------------------------------------- derived tables

def page_count(decoded: DataFrame) -> DataFrame:
    """Declared ``/Count`` of the root page tree; NULL when unreadable."""
    return decoded.select("pdf_url", F.when(F.col("readable"), F.col("declared_pages")).alias("num_pages"))


def page_rows(decoded: DataFrame) -> DataFrame:
    """One row per page present of every readable document."""
    return (decoded.where("readable")
                   .select("pdf_url", "text_ok", F.inline("pages")))


def page_text(decoded: DataFrame) -> DataFrame:
    """Text of every page; documents whose content cannot be decoded give no rows."""
    return (decoded.where(F.col("readable") & F.col("text_ok"))
                   .select("pdf_url", F.inline("pages"))
                   .select("pdf_url", "page_no", F.coalesce("text", F.lit("")).alias("page_text")))


def annotations(decoded: DataFrame) -> DataFrame:
    return (page_rows(decoded).select("pdf_url", "page_no", F.inline("annots"))
            .select("pdf_url", "page_no", "annot_pos", "subtype", "own_ft", "field_type",
                    "array_indirect", "annot_indirect"))


def _widget_fillable(a) -> F.Column:
    return (a["subtype"] == "Widget") & a["field_type"].isin(*FILLABLE_TYPES)


def page_fillable_expr(page) -> F.Column:
    """Any annotation is a Tx/Ch/Btn widget, field type own or inherited."""
    return F.coalesce(F.exists(page["annots"], _widget_fillable), F.lit(False))


def page_fillable(decoded: DataFrame) -> DataFrame:
    return page_rows(decoded).select(
        "pdf_url", "page_no",
        F.coalesce(F.exists("annots", _widget_fillable), F.lit(False)).alias("fillable"))


def compat_page_outcome(page) -> F.Column:
    """Outcome of one page under the legacy first-annotation check.

    NULL means "undecided, go on to the next page".
    """
    # The array's first element: a position-0 row exists only when it is a dictionary.
    first = F.try_element_at(F.filter(page["annots"], lambda a: a["annot_pos"] == 0), F.lit(1))
    decides = first.isNotNull() & first["array_indirect"]
    return (F.when(~decides, F.lit(None).cast("string"))
             .when(~first["annot_indirect"], F.lit(CHECK_FAILED))
             .when((first["subtype"] == "Widget") & first["own_ft"].isNull(), F.lit(CHECK_FAILED))
             .when((first["subtype"] == "Widget") & first["own_ft"].isin(*FILLABLE_TYPES), F.lit(FILLABLE))
             .otherwise(F.lit(None).cast("string")))


def fillable_verdict(maxpages: int = 5, compat: bool = False) -> F.Column:
    """Three-way verdict over the first ``maxpages`` pages (0 = all pages)."""
    pages = F.col("pages")
    if maxpages > 0:
        pages = F.slice(pages, 1, maxpages)
    if compat:
        outcomes = F.filter(F.transform(pages, compat_page_outcome), lambda o: o.isNotNull())
        verdict = F.coalesce(F.try_element_at(outcomes, F.lit(1)), F.lit(NOT_FILLABLE))
    else:
        verdict = F.when(F.exists(pages, page_fillable_expr), F.lit(FILLABLE)).otherwise(F.lit(NOT_FILLABLE))
    return F.when(F.col("readable"), verdict).otherwise(F.lit(CHECK_FAILED))


def document_fillable(decoded: DataFrame, maxpages: int = 5, compat: bool = False) -> DataFrame:
    return decoded.select("pdf_url", fillable_verdict(maxpages, compat).alias("is_fillable"))


def joined_text(pages) -> F.Column:
    """Page texts in page order, newlines as spaces, each page ending in a form feed."""
    chosen = F.filter(pages, lambda p: p["text"].isNotNull())
    return F.array_join(F.transform(chosen, lambda p: F.concat(
        F.translate(p["text"], "\n", " "), F.lit("\f"))), "")


def pages_extracted(pages) -> F.Column:
    return F.size(F.filter(pages, lambda p: p["text"].isNotNull())).cast("int")


def document_text(decoded: DataFrame) -> DataFrame:
    """One row per document with page rows: the joined text and its page count."""
    ok = decoded.where(F.col("readable") & F.col("text_ok") & (F.size("pages") > 0))
    return ok.select("pdf_url", pages_extracted(F.col("pages")).alias("n_pages"),
                     joined_text(F.col("pages")).alias("text"))


def page_text_quality(decoded: DataFrame) -> DataFrame:
    """Per readable document: pages, pages with no extractable text, and their share.

    Documents made of scanned pages show up with a share near 1.
    """
    ok = decoded.where(F.col("readable") & F.col("text_ok") & (F.size("pages") > 0))
    blank = F.size(F.filter("pages", lambda p: F.trim(F.coalesce(p["text"], F.lit(""))) == ""))
    return ok.select("pdf_url", F.size("pages").cast("int").alias("n_pages"),
                     blank.cast("int").alias("n_blank_pages"),
                     (blank / F.size("pages")).alias("blank_share"))


def extraction_status(decoded: DataFrame) -> DataFrame:
    ok = F.col("readable") & F.col("text_ok")
    return decoded.select(
        "pdf_url",
        F.when(ok, "Success").otherwise("Failed").alias("scrape_status"),
        F.when(ok, F.lit(None).cast("string")).otherwise(
            F.coalesce(F.col("text_error"), F.col("parse_error"), F.lit("unreadable"))).alias("error"))


def document_revisions(fetches: DataFrame) -> DataFrame:
    """Good copies whose bytes differ from the URL's good copy before, with what changed.

    Revisions are found from digests; only the copies they compare are decoded.
    """
    from pyspark.sql import Window
    good = fetches.where((F.col("http_status") == 200) & F.col("content").isNotNull())
    w = Window.partitionBy("pdf_url").orderBy("fetched_at")
    revised = (good.select("pdf_url", "fetched_at", F.sha2("content", 256).alias("digest")).dropDuplicates(["pdf_url", "fetched_at"])
               .select("pdf_url", "fetched_at", F.lag("fetched_at").over(w).alias("previous_fetched_at"),
                       (F.lag("digest").over(w) != F.col("digest")).alias("changed")).where("changed").drop("changed"))
    compared = revised.select("pdf_url", F.explode(F.array("fetched_at", "previous_fetched_at")).alias("fetched_at"))
    read = (decode_pdfs(good.select("pdf_url", "fetched_at", "content").join(compared, ["pdf_url", "fetched_at"], "left_semi"))
            .select("pdf_url", "fetched_at", F.when(F.col("readable"), F.col("declared_pages")).alias("num_pages"),
                    fillable_verdict(0).alias("is_fillable"),
                    F.when(F.col("readable") & F.col("text_ok"), F.sha2(F.regexp_replace(joined_text(F.col("pages")), r"(?U)\s+", ""), 256)).alias("text"))
            .dropDuplicates(["pdf_url", "fetched_at"]))
    before = read.select("pdf_url", *(F.col(c).alias(f"previous_{c}") for c in ("fetched_at", "num_pages", "is_fillable", "text")))
    return (revised.join(read, ["pdf_url", "fetched_at"]).join(before, ["pdf_url", "previous_fetched_at"])
            .select("pdf_url", "fetched_at", "previous_fetched_at", "num_pages", "previous_num_pages", "is_fillable",
                    "previous_is_fillable", (F.col("text") != F.col("previous_text")).alias("text_changed")))


def page_count_histogram(counts: DataFrame) -> DataFrame:
    """Documents per declared page count, with the cumulative share of non-NULL counts."""
    from pyspark.sql import Window
    hist = counts.groupBy("num_pages").agg(F.count(F.lit(1)).alias("n_docs"))
    # The histogram has one row per distinct page count, bounded by the
    # largest page count rather than by the number of documents, so a running
    # sum over it in one task is cheap.
    w = Window.orderBy(F.col("num_pages").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(F.when(F.col("num_pages").isNotNull(), F.col("n_docs"))).over(Window.partitionBy())
    return hist.select(
        "num_pages", "n_docs",
        F.when(F.col("num_pages").isNotNull(), F.sum("n_docs").over(w) / total).alias("cum_share"))


def approx_page_count_quantiles(counts: DataFrame, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of declared page counts (mergeable sketch, one pass)."""
    vals = counts.where(F.col("num_pages").isNotNull())
    agg = vals.agg(F.percentile_approx("num_pages", list(qs), 10000).alias("v"),
                   F.count(F.lit(1)).alias("n_values"))
    zipped = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))
    return (agg.select(F.inline(zipped), "n_values")
               .select("q", F.col("value").cast("int").alias("value"), "n_values"))
