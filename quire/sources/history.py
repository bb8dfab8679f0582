"""Loading scrape output files of earlier runs into typed, queryable tables.

Earlier runs wrote one backtick-separated CSV file per worker, with the
ten-field header ``pdf_id .. nlp``.  Here each stored record is one row of a
``(source_file, line_no, record)`` table.  Records are split exactly as the
writer's dialect quotes them (a field starting with ``"`` runs to the next
lone quote; doubled quotes mean one quote), checked, typed, and either
loaded or quarantined with a reason.  Splitting one record is a small
per-row helper run in Arrow batches; everything else is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from quire.schemas import LOADED_RECORD
from quire.session import ship_package
from quire.sources.versions import read_current, write_next

HEADER = ["pdf_id", "from_page", "pdf_url", "dl_status", "scrape_status", "num_pages",
          "num_pages_scraped", "is_fillable", "text", "nlp"]
SPLIT = StructType([StructField("fields", ArrayType(StringType())), StructField("problem", StringType())])
_INT = r"^[+-]?[0-9]+$"


def split_record(rec: str | None, sep: str = "`", quote: str = '"'):
    """Fields of one record, or ``(None, 'unbalanced_quote')``."""
    if rec is None:
        return None, "unbalanced_quote"
    fields, i, n = [], 0, len(rec)
    while True:
        if i < n and rec[i] == quote:
            j, buf = i + 1, []
            while True:
                k = rec.find(quote, j)
                if k < 0:
                    return None, "unbalanced_quote"
                if rec.startswith(quote * 2, k):
                    buf.append(rec[j:k + 1])
                    j = k + 2
                    continue
                buf.append(rec[j:k])
                j = k + 1
                break
            k = rec.find(sep, j)
            fields.append("".join(buf) + (rec[j:] if k < 0 else rec[j:k]))
            if k < 0:
                return fields, None
            i = k + 1
        else:
            k = rec.find(sep, i)
            if k < 0:
                fields.append(rec[i:])
                return fields, None
            fields.append(rec[i:k])
            i = k + 1


def _split_udf():
    from pyspark.sql.functions import pandas_udf

    @pandas_udf(SPLIT)
    def split(records):
        import pandas as pd
        from quire.sources.history import split_record
        out = [split_record(r) for r in records]
        return pd.DataFrame({"fields": [o[0] for o in out], "problem": [o[1] for o in out]})

    return split


def parsed_records(history: DataFrame) -> DataFrame:
    """Distinct stored records (header excluded), split and checked.

    Adds ``fields`` and ``reason`` (NULL when the record loads).
    """
    ship_package(history.sparkSession)
    rows = history.dropDuplicates(["source_file", "line_no"]).where(F.col("line_no") != 0)
    parts = rows.withColumn("_s", _split_udf()(F.col("record")))
    f = F.col("_s.fields")
    n = F.size(f)
    shape_ok = (n == 10) | ((n == 5) & (F.try_element_at(f, F.lit(4)) == "Error"))

    def is_int(i, int_type=False):
        v = F.try_element_at(f, F.lit(i))
        ok = v.rlike(_INT)
        cast = v.try_cast(IntegerType()) if int_type else v.try_cast("long")
        return ok & cast.isNotNull()

    def empty_or_int(i):
        v = F.try_element_at(f, F.lit(i))
        return F.coalesce(v == "", F.lit(True)) | is_int(i, True)

    numbers_ok = is_int(1) & F.when(n == 10, empty_or_int(6) & empty_or_int(7)).otherwise(F.lit(True))
    reason = (F.when(F.col("_s.problem").isNotNull(), F.col("_s.problem"))
               .when(~shape_ok, F.lit("field_count"))
               .when(~numbers_ok, F.lit("bad_number")))
    return parts.select("source_file", "line_no", "record", f.alias("fields"), reason.alias("reason"))


def quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason", "record")


def _field(i, cast=None):
    v = F.try_element_at(F.col("fields"), F.lit(i))
    v = F.when(v != "", v)
    return v.cast(cast) if cast else v


def loaded_records(parsed: DataFrame) -> DataFrame:
    """One typed row per ``(source_file, pdf_id)``.

    Five-field ``Error`` records are padded, their message moved to
    ``error``; a ``Failed`` record and its ``Error`` record in the same file
    merge into one row holding the ``Failed`` values and the message.
    """
    ok = parsed.where(F.col("reason").isNull())
    full = F.size("fields") == 10
    typed = ok.select(
        "source_file", "line_no",
        _field(1, "long").alias("pdf_id"), _field(2).alias("from_page"), _field(3).alias("pdf_url"),
        _field(4).alias("dl_status"),
        F.when(full, _field(5)).alias("scrape_status"),
        F.when(full, _field(6, "int")).alias("num_pages"),
        F.when(full, _field(7, "int")).alias("num_pages_scraped"),
        F.when(full, _field(8)).alias("is_fillable"),
        F.when(full, _field(9)).alias("text"),
        F.when(full, _field(10)).alias("nlp"),
        F.when(~full, _field(5)).alias("error"))
    cols = [c for c in LOADED_RECORD.fieldNames() if c not in ("source_file", "pdf_id")]
    is_err = F.col("dl_status") == "Error"
    grouped = typed.groupBy("source_file", "pdf_id").agg(
        F.max_by(F.struct(*cols), F.struct((~is_err).cast("int"), F.col("line_no"))).alias("r"),
        F.max(F.when(is_err, F.col("error"))).alias("_err"))
    return grouped.select(
        "source_file", "pdf_id",
        *[F.col(f"r.{c}").alias(c) for c in cols if c != "error"],
        F.coalesce(F.col("r.error"), F.col("_err")).alias("error"))


def load_scrape_table(history: DataFrame, table_path: str | None = None,
                      quarantine_path: str | None = None) -> DataFrame:
    """Load scrape files into one table (written to ``table_path`` when given)."""
    parsed = parsed_records(history)
    if quarantine_path or table_path:
        parsed = parsed.checkpoint(eager=True)
    if quarantine_path:
        quarantine(parsed).write.mode("overwrite").parquet(quarantine_path)
    loaded = loaded_records(parsed)
    if table_path:
        loaded.write.mode("overwrite").parquet(table_path)
        return history.sparkSession.read.parquet(table_path)
    return loaded


# ---------------------------------------------------------------- reports on loaded files

def run_time_key(source_file) -> F.Column:
    """(month, day, hour, minute) from ``scrape_<node>_<M>_<D>_<h>_<m>.csv``, as numbers."""
    pat = r"_(\d+)_(\d+)_(\d+)_(\d+)\.csv$"
    sf = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.struct(*[F.regexp_extract(sf, pat, i).try_cast("int").alias(n)
                      for i, n in enumerate(["month", "day", "hour", "minute"], start=1)])


def merge_scrape_results(loaded: DataFrame, table_path: str | None = None) -> DataFrame:
    """Latest record per URL across files; merges into ``table_path`` idempotently.

    The newest run wins, ties to the greater file name, then the greater
    ``pdf_id``.  ``max_by`` aggregates partially, so a URL recorded very
    often costs no single task more than its share.
    """
    cols = ["pdf_url", "source_file", "pdf_id", "dl_status", "scrape_status", "num_pages",
            "is_fillable", "text"]
    new = loaded.where(F.col("pdf_url").isNotNull()).select(*cols)
    old = read_current(loaded.sparkSession, table_path) if table_path else None
    if old is not None:
        new = new.unionByName(old.select(*cols))
    order = F.struct(run_time_key("source_file").alias("t"), F.col("source_file"), F.col("pdf_id"))
    merged = (new.groupBy("pdf_url").agg(F.max_by(F.struct(*cols[1:]), order).alias("r"))
                 .select("pdf_url", *[F.col(f"r.{c}").alias(c) for c in cols[1:]]))
    return write_next(merged, table_path) if table_path else merged


def history_status_by_file(history: DataFrame, parsed: DataFrame, loaded: DataFrame) -> DataFrame:
    files = history.select("source_file").distinct()
    l = loaded.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_loaded"),
        F.count(F.when((F.col("dl_status") == "Success") & (F.col("scrape_status") == "Success"), 1)).alias("n_success"),
        F.count(F.when(F.col("dl_status") == "Failed", 1)).alias("n_failed"),
        F.count(F.when(F.col("dl_status") == "Error", 1)).alias("n_error"),
        F.count(F.when(F.col("dl_status") == "Not a PDF", 1)).alias("n_not_pdf"))
    q = quarantine(parsed).groupBy("source_file").agg(F.count(F.lit(1)).alias("n_quarantined"))
    out = files.join(l, "source_file", "left").join(q, "source_file", "left")
    return out.select("source_file", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                                       ["n_loaded", "n_success", "n_failed", "n_error", "n_not_pdf",
                                        "n_quarantined"]])


MENTION_ROW = StructType([StructField("text", StringType()), StructField("ner", StringType()),
                          StructField("begin", IntegerType()), StructField("end", IntegerType())])


def parse_printed_mentions(s: str | None):
    """Mentions from a printed list of dictionaries; None unless well formed."""
    import ast
    if not s or not s.strip():
        return None
    try:
        val = ast.literal_eval(s.strip())
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return None
    if not isinstance(val, list) or not all(isinstance(d, dict) for d in val):
        return None

    def as_int(v):
        try:
            return int(v) if v is not None and not isinstance(v, bool) else None
        except (TypeError, ValueError):
            return None
    return [{"text": None if d.get("text") is None else str(d.get("text")),
             "ner": None if d.get("ner") is None else str(d.get("ner")),
             "begin": as_int(d.get("characterOffsetBegin")),
             "end": as_int(d.get("characterOffsetEnd"))} for d in val]


def history_entities(loaded: DataFrame) -> DataFrame:
    """Typed mention rows from the printed entity lists of earlier files."""
    from pyspark.sql.functions import pandas_udf
    ship_package(loaded.sparkSession)

    @pandas_udf(ArrayType(MENTION_ROW))
    def parse(col):
        import pandas as pd
        from quire.sources.history import parse_printed_mentions
        return pd.Series([parse_printed_mentions(s) for s in col])

    has = loaded.where(F.col("nlp").isNotNull())
    return (has.select("source_file", "pdf_id", F.posexplode_outer(parse(F.col("nlp"))).alias("pos", "m"))
               .where(F.col("pos").isNotNull())
               .select("source_file", "pdf_id", F.col("pos").cast("int").alias("pos"),
                       "m.text", "m.ner", "m.begin", "m.end"))
