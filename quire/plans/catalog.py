"""One table of all PDFs ever scraped, which every run adds to.

The catalog is stored in buckets by URL.  A run is compared with what its URLs
have already, and only rows that say something new are appended, so a merge
moves the run's rows and never the catalog.  Reading it groups each bucket
where it lies.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import urls
from quire.session import saved
from quire.sources.history import run_time_key

BUCKETS = 64
SHOWN = ["source", "dl_status", "scrape_status", "num_pages", "is_fillable", "text"]
#: A good record beats any other, the present queue any file, and later files earlier ones.
RANK = "struct<good:int,present:int,run:struct<month:int,day:int,hour:int,minute:int>,source:string,pdf_id:bigint>"
TABLES = {"records": f"pdf_url string, rank {RANK}, source string, dl_status string, scrape_status string, num_pages int, is_fillable string, text string",
          "referrers": "pdf_url string, from_page string"}


def _table(spark: SparkSession, path: str, part: str) -> str:
    """The name under which the session knows one of the catalog's two stored tables."""
    name = f"pdf_catalog_{part}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    location = f"{path}/{part}".replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({TABLES[part]}) USING parquet CLUSTERED BY (pdf_url) SORTED BY (pdf_url) INTO {BUCKETS} BUCKETS LOCATION '{location}'")
    return name


def file_records(loaded: DataFrame) -> DataFrame:
    """Records loaded from earlier scrape files, as :func:`add_run` takes them."""
    return loaded.withColumns({"source": F.col("source_file"), "present": F.lit(0), "run": run_time_key("source_file")})


def queue_records(records: DataFrame) -> DataFrame:
    """Records of the present queue, as :func:`add_run` takes them."""
    return records.withColumns({"source": F.lit("queue"), "present": F.lit(1), "run": F.lit(None).cast("struct<month:int,day:int,hour:int,minute:int>")})


def add_run(records: DataFrame, path: str) -> None:
    """Add a run's records to the catalog at ``path``; runs may come in any order, in parts, or twice."""
    spark = records.sparkSession
    records = records.where(urls.is_pdf_url("pdf_url"))
    rank = F.struct(F.coalesce((F.col("scrape_status") == "Success").cast("int"), F.lit(0)).alias("good"), "present", "run", "source", F.col("pdf_id").cast("long").alias("pdf_id"))
    best = records.withColumn("rank", rank).groupBy("pdf_url").agg(F.max_by(F.struct("rank", *SHOWN), "rank").alias("r")).select("pdf_url", "r.*")
    table = _table(spark, path, "records")
    held = spark.table(table).groupBy("pdf_url").agg(F.max("rank").alias("held"))
    news = best.join(held, "pdf_url", "left").where("held IS NULL OR rank > held").drop("held")
    saved(news, "catalog_news").write.insertInto(table)

    table = _table(spark, path, "referrers")
    pairs = records.where("from_page <> ''").select("pdf_url", "from_page").distinct()
    saved(pairs.join(spark.table(table), ["pdf_url", "from_page"], "left_anti"), "catalog_referrers").write.insertInto(table)


def catalog(spark: SparkSession, path: str) -> DataFrame:
    """The current record of every PDF, and how many pages refer to it."""
    best = (spark.table(_table(spark, path, "records")).groupBy("pdf_url").agg(F.max_by(F.struct(*SHOWN), "rank").alias("r")).select("pdf_url", "r.*"))
    referrers = spark.table(_table(spark, path, "referrers")).groupBy("pdf_url").agg(F.count_distinct("from_page").alias("n"))
    return best.join(referrers, "pdf_url", "left").select("pdf_url", *SHOWN, F.coalesce("n", F.lit(0)).cast("long").alias("n_referrers"))
