"""Ready-to-run corpus jobs over a folder of tables, one function per job.

Each takes ``(spark, root)``, reads ``<root>/<table>.parquet`` whole and
returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import (centroids, decontaminate, langid, licenses, mixing, near_duplicates, neighbour_votes, quality,
                       secret_scan, token_count, url_filter, whitening)

TOKENIZER = "byte_bpe_50k.json"
URL_RULES = (("net/", url_filter.BLOCK), ("example.net/en/", url_filter.ALLOW),
             ("example.com/de/", url_filter.BLOCK), ("org/fr/", url_filter.ALLOW))


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text counts, perplexity and verdict of every document."""
    return quality.quality_rules(read(spark, root, "documents"))


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's URL, by rule or by language models."""
    return url_filter.filter_urls(read(spark, root, "pages"), URL_RULES)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter that taught nothing, to measure accuracy on.
    """
    docs = read(spark, root, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)))
    model = langid.fit(docs.filter(~F.col("held_out")))
    return langid.predict(docs, model, ["doc_id", "held_out"])


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, as counts and spans."""
    return secret_scan.scan_report(read(spark, root, "documents"))


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document; tokenizer files lie in the folder that TOKENIZER_DIR names."""
    return token_count.count_tokens(read(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def near_duplicates_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one that is kept of each."""
    return near_duplicates.near_duplicates(read(spark, root, "documents"))


def find_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that each document leaks."""
    return decontaminate.judge_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in every document."""
    return licenses.scan_licenses(read(spark, root, "documents"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by its labelled neighbours; ``held_out`` marks the fifth that never votes.

    Scores from 0.3 on count as good: a doubtful text stays.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = read(spark, root, "documents").withColumn("held_out", held_out)
    labels = read(spark, root, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = neighbour_votes.score(docs, neighbour_votes.fit(docs, labels), ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on its sixteen main components; a deviation beyond a long is null."""
    return (whitening.whiten(read(spark, root, "embeddings"), "vec_id", "embedding")
            .withColumn("deviation", F.col("deviation").try_cast("long")))


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's cluster among sixteen, with its distance and the clusters' inertia."""
    return centroids.cluster_vectors(read(spark, root, "embeddings"), "vec_id", "embedding", dimensions=64)


def own_source() -> Column:
    """The array of a document's one source; no source sorts after all others."""
    return F.array(F.coalesce("source", F.lit("\U0010FFFF")))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    return mixing.mix_sources(read(spark, root, "documents"), own_source()).select(
        "row.doc_id", "size", F.col("sources")[0]["size"].alias("source_size"), F.col("sources")[0]["target"].alias("target"), "taken")
