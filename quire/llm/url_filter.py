"""URL filtering: host and path rules first, then two character language models.

URLs that a rule allows or blocks teach one variable-order Markov model each.
A URL without a rule is judged by the difference of its log-likelihoods under
the two, per character, against a threshold set on URLs held back from training.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quire.llm import kernels as K
from quire.llm.ngram_model import NgramModel, count_ngrams, fit_witten_bell, ngram_keys, summed
from quire.operators.parallel import spread
from quire.session import ship_package

ALLOW, BLOCK = "allow", "block"
ORDER = 4
#: One URL in this many is kept from training, to set the threshold.
HELD_BACK = 5


def _fold_bytes() -> np.ndarray:
    """Letters without case, digits, and the marks that URLs are made of."""
    fold = np.full(256, 50, np.uint32)
    fold[ord("a"):ord("z") + 1] = fold[ord("A"):ord("Z") + 1] = np.arange(1, 27)
    fold[ord("0"):ord("9") + 1] = np.arange(27, 37)
    fold[list(b"/.-_~%:@+=,")] = np.arange(37, 48)
    return fold


FOLD = _fold_bytes()


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def match_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest (rule, verdict) that fits, as a struct, or null.

    A rule ``host/path`` fits its host and all subdomains where the URL's path
    starts with the rule's.  ``rules`` is an editor's list, written into the plan.
    """
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def log_ratio(rows: DataFrame, models: dict[str, NgramModel]) -> DataFrame:
    """Add ``ratio``: log-likelihood under the accepted model less that under the rejected one, per character of text."""
    shared = rows.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accepted, rejected = shared.value[ALLOW], shared.value[BLOCK]
        for batch in batches:
            ratio = np.zeros(batch.num_rows)
            for first, data, offsets in K.text_slices(batch.column("text")):
                keys = ngram_keys(data, offsets, ORDER, FOLD)
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
                gain = np.bincount(row, accepted.log_probs(keys) - rejected.log_probs(keys), len(offsets) - 1)
                ratio[first:first + len(gain)] = gain / np.maximum(np.diff(offsets), 1)
            yield pa.record_batch([*batch.columns, pa.array(ratio)], [*batch.schema.names, "ratio"])

    return rows.mapInArrow(score, StructType([*rows.schema, StructField("ratio", DoubleType())]))


def fit_models(labelled: DataFrame) -> dict[str, NgramModel]:
    """One model for the allowed and one for the blocked texts (columns text, lang = verdict)."""
    counts = count_ngrams(labelled, ORDER, FOLD).toPandas()
    parts = {v: counts[counts["lang"] == v] for v in (ALLOW, BLOCK)}
    return {v: fit_witten_bell(*summed(p["key"].to_numpy(np.uint32), p["n"].to_numpy(np.int64)), ORDER) for v, p in parts.items()}


def calibrate(scored: DataFrame) -> float:
    """The threshold with the fewest errors, both verdicts weighing alike, from percentiles of each one's ratios."""
    rows = scored.groupBy("lang").agg(F.percentile_approx("ratio", [i / 100 for i in range(101)]).alias("q")).collect()
    q = {r["lang"]: np.array(r["q"]) for r in rows}
    if len(q) < 2:
        return 0.0
    tried = np.unique(np.concatenate(list(q.values())))
    errors = [np.mean(q[ALLOW] < t) + np.mean(q[BLOCK] >= t) for t in tried]
    best = int(np.argmin(errors))
    return float((tried[best] + tried[max(best - 1, 0)]) / 2)


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Judge every page's url: page_id, host, path, rule, verdict and, without a rule, the model's ratio and threshold.

    Without a host there is nothing to judge by, so a null or malformed url is
    blocked.  If the rules don't give examples of both verdicts, every other
    url is allowed.  Repeated rows are judged alike; other columns are ignored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    host, path = url_parts(F.col("url"))
    rows = (spread(pages.select("page_id", "url")).select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("found", match_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", "found.rule", "found.verdict", F.concat("host", "path").alias("text")))
    labelled = rows.filter("verdict is not null").select("text", F.col("verdict").alias("lang"))
    held_back = F.pmod(F.xxhash64("text"), F.lit(HELD_BACK)) == 0
    models = fit_models(labelled.filter(~held_back))
    ready = all(len(m.levels[0][0]) for m in models.values())
    threshold = calibrate(log_ratio(labelled.filter(held_back), models)) if ready else 0.0
    judged = log_ratio(rows, models) if ready else rows.withColumn("ratio", F.lit(0.0))
    verdict = F.when((F.col("host") != "") & (F.col("ratio") >= threshold), ALLOW).otherwise(BLOCK)
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", verdict).alias("verdict"),
                         F.when(F.col("rule").isNull(), F.col("ratio")).alias("ratio"), F.lit(threshold).alias("threshold"))
