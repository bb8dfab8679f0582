"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps.
:func:`run` applies them in order and writes every stage's result to the
shared scratch folder, where the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import decontaminate, langid, mixing, near_duplicates, secret_scan
from quire.llm.jobs import own_source, read
from quire.session import scratch_path

#: The least share of a text's character n-grams that its language must explain.
LEAST_SCORE = 0.3
#: Texts that share this percentage of their word shingles are copies of one another.
MIN_PERCENT = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or letters, and those that no learned language explains."""
    columns = docs.columns
    model = langid.fit(docs)
    judged = langid.predict(docs.select(F.struct("*").alias("row"), "text"), model, ["row"])
    return judged.filter((F.col("lang_pred") != langid.UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(*(F.col("row")[c].alias(c) for c in columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    Rows that repeat an id are that one document, so all of them stay or go.
    """
    dropped = near_duplicates.near_duplicates(docs, MIN_PERCENT).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a piece of a benchmark item."""
    leaks = decontaminate.find_leaks(docs, read(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("leaked_id")), "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts by their kind; no document is dropped."""
    return secret_scan.redact_documents(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the mix takes, with their words, the words taken and how often that repeats them."""
    columns = docs.columns
    mixed = mixing.mix_sources(docs, own_source()).filter("taken > 0")
    own = {"mix_size": F.col("size"), "mix_taken": F.col("taken"), "mix_repeats": F.col("taken") / F.col("size")}
    return mixed.select(*(F.col("row")[c].alias(c) for c in columns), *(c.alias(n) for n, c in own.items() if n not in columns))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mix", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs, root = read(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
