"""A word that makes up two thirds of a corpus must not land in one task when term tables are joined."""

import pytest
from pyspark.sql import functions as F

from quire.operators import features, text

DOCS = "doc_id long, text string"
WORDS = [a + b + c for a in "bcdfgklmnprstvz" for b in "aeiou" for c in "bdgklmnprst"]

# Small tables stand in for large ones: no broadcast, and a partition of over 8 kB counts as large.
LARGE = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "20",
         "spark.sql.adaptive.coalescePartitions.enabled": "false",
         "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
         "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
         "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3"}


@pytest.fixture()
def as_if_large(spark):
    before = {k: spark.conf.get(k) for k in LARGE}
    for k, v in LARGE.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.fixture()
def docs(spark):
    """Every document says "the"; other words are rare."""
    words = F.array(*[F.lit(w) for w in WORDS])
    rare = F.element_at(words, (F.xxhash64("id") % len(WORDS)).cast("int") * F.signum(F.xxhash64("id") % len(WORDS)).cast("int") + 1)
    return spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("the"), F.when(F.col("id") % 2 == 0, rare)).alias("text")).repartition(8)


def _splits_a_join(rows) -> bool:
    frame = rows.select("*")                                      # planned and run under the fixture's settings
    frame.collect()
    return "skew=true" in frame._jdf.queryExecution().executedPlan().toString()


def test_tfidf(docs, as_if_large):
    assert _splits_a_join(features.tfidf_vectors(docs))


def test_compat_tfidf(docs, as_if_large):
    assert _splits_a_join(features.tfidf_vectors_compat(docs))


def test_lemmas(spark, docs, as_if_large):
    lexicon = spark.createDataFrame([(w,) for w in [*WORDS, "the"]], "lemma string")
    exceptions = spark.createDataFrame([("geese", "goose")], "form string, lemma string")
    assert _splits_a_join(text.lemmatize(docs, lexicon, exceptions))


def test_stop_words(spark, docs, as_if_large):
    words = spark.createDataFrame([(w,) for w in WORDS], "word string")
    assert _splits_a_join(text.remove_stopwords(docs, words))
