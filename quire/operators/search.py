"""Word search over scraped texts: an index saved as tables, and ranked answers from it.

The index holds one row per word and document, so a search reads only the
rows of its own words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.operators.text import explode_terms

SATURATION = 1.2
LENGTH_SHARE = 0.75


def build_index(docs: DataFrame, path: str) -> None:
    """Save the words of ``docs`` (doc_id, text) under ``path``: postings sorted by word, and the corpus's size."""
    spark = docs.sparkSession
    words = docs.select("doc_id", T.tokenize(F.col("text")).alias("words")).where(F.size("words") > 0)
    postings = (explode_terms(words.withColumn("length", F.size("words")), ["doc_id", "length"], "words")
                .groupBy("doc_id", "length", "term").agg(F.count("*").alias("f")))
    postings.repartitionByRange("term", "doc_id").sortWithinPartitions("term").write.mode("overwrite").parquet(f"{path}/postings")
    lengths = spark.read.parquet(f"{path}/postings").select("doc_id", "length").distinct()
    lengths.agg(F.count("*").alias("n_docs"), F.avg("length").alias("mean_length")).write.mode("overwrite").parquet(f"{path}/size")


def search(spark: SparkSession, path: str, searches: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` most relevant documents per search: search, rank, doc_id, score (BM25)."""
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(T.tokenize(F.col("search")))).alias("term"))
    terms = [r["term"] for r in asked.select("term").distinct().collect()]
    size = spark.read.parquet(f"{path}/size").first()
    found = spark.read.parquet(f"{path}/postings").where(F.col("term").isin(*terms))
    df = found.groupBy("term").agg(F.count("*").alias("df"))
    weight = F.log(1 + (size["n_docs"] - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(size["mean_length"]))
    scored = (found.join(df, "term").join(asked, "term")
              .withColumn("part", weight * (SATURATION + 1) * F.col("f") / (F.col("f") + norm))
              .groupBy("search", "doc_id").agg(F.sum("part").alias("score")))
    # Spark cuts each task's rows to its own best k before they meet.
    w = Window.partitionBy("search").orderBy(F.round("score", 9).desc(), "doc_id")
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                  .select("search", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))
