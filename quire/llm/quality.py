"""Quality rules: counts of words, marks and repeats, then perplexity bands of spelling and wording.

Spelling is judged by a character n-gram model, counted by Spark over every
document, smoothed with modified Kneser-Ney and sent to the workers as sorted
arrays.  A document is rejected when its perplexity lies outside its language's
band, on either side: noise and mark-up read as too surprising, chants and
templates as too plain.  Wording is judged by the words and word pairs of the
whole corpus (:mod:`quire.llm.word_pairs`): texts whose words don't follow each
other as elsewhere are rejected too.  Each limit follows from how the scores of
all the language's documents spread, and is wider for short texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm import kernels as K
from quire.llm.ngram_model import NgramModel, count_ngrams, fit_kneser_ney, ngram_keys, summed
from quire.llm.word_pairs import corpus_counts, in_blocks, known_counts, range_count, unpacked, word_surprise
from quire.operators.parallel import spread
from quire.session import scratch_path, ship_package

ORDER = 4
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
MAX_MARK_PERCENT = 1
#: Marked-up texts teach a language's spelling this many times less than prose, unless most of its text is marked up.
MARKED_WEIGHT = 8
#: How far beyond its median a language's band reaches, in distances from median to quartile: 4 standard deviations of a normal distribution.
BAND_REACH = 6.0
#: A short text's mean surprise strays further than a long one's; from about this many characters on, topic and style keep it from settling more.
SETTLED_CHARS = 1000
#: The least distance from median to quartile assumed, for languages with few or very uniform documents.
MIN_SPREAD = 0.3
_MARK = np.zeros(256, bool)
_MARK[list(b"#*$%&|<>")] = True

_MEASURES = ("doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
             "n_repeat_words long, log_perplexity double, word_log_perplexity double")
_COMPUTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_perplexity")


def text_measures(data: np.ndarray, rows: np.ndarray) -> dict[str, np.ndarray]:
    """Word, mark and repeat counts of each row of a text slice."""
    starts, ends, word_rows = K.words(data, rows)
    row = K.row_of(word_rows)
    inside = ~K.SPACE[data]
    out = {"n_words": np.diff(word_rows), "word_chars": K.per_row(inside & (data & 0xC0 != 0x80), rows),
           "n_symbols": K.per_row(_MARK[data], rows)}

    windows, at = K.window_hashes(K.span_hashes(data, starts, ends), word_rows, WINDOW)
    again, _ = K.repeats(windows, row[at])
    cover = np.zeros(len(starts) + WINDOW + 1, np.int64)
    np.add.at(cover, at[again], 1)
    np.add.at(cover, at[again] + WINDOW, -1)
    out["n_repeat_words"] = K.per_row(np.cumsum(cover)[:len(starts)] > 0, word_rows)

    starts, ends, line_rows = K.runs(data != 10, rows)
    with_word = np.zeros(len(data) + 1, np.int64)
    np.cumsum(inside, out=with_word[1:])
    full = with_word[ends] > with_word[starts]
    row = K.row_of(line_rows)[full]
    _, earlier = K.repeats(K.span_hashes(data, starts[full], ends[full]), row)
    out["n_dup_lines"] = np.bincount(row[earlier], minlength=len(rows) - 1)
    return out


def _is_prose(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Texts with few mark-up characters; at full weight the others would teach the model the noise it is meant to find."""
    return 100 * K.per_row(_MARK[data], rows) <= MAX_MARK_PERCENT * np.diff(rows)


def fit_models(docs: DataFrame, order: int = ORDER) -> dict[str, NgramModel]:
    """One model per language, null counting as ''. At most 64**order counts per language reach the driver."""
    counts = count_ngrams(docs.withColumn("lang", F.coalesce("lang", F.lit(""))), order, trusted=_is_prose).toPandas()
    models = {}
    for lang, part in counts.groupby("lang"):
        prose, marked = part["n"].to_numpy(), part["doubted"].to_numpy()
        n = prose + (marked if marked.sum() > prose.sum() else marked // MARKED_WEIGHT)
        models[lang] = fit_kneser_ney(*summed(part["key"].to_numpy(np.uint32)[n > 0], n[n > 0]), order)
    return models


def measure(docs: DataFrame, models: dict[str, NgramModel]) -> DataFrame:
    """One row per document with its text measures and mean negative log-probability per character and per word."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    ranges = range_count(docs)
    blocks = in_blocks(docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang")))

    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        # Blocks of equal name are copies of each other, and so are their answers.
        answers = answers.group_by("range", use_threads=False).aggregate([("size", "first"), ("n", "first")]).rename_columns(["range", "size", "n"])
        known = known_counts(blocks["docs"][0], answers, ranges)
        return pa.concat_tables([score_part(unpacked(part), known) for part in blocks["docs"][0]] * len(blocks))

    def score_part(docs: pa.Table, known: tuple[np.ndarray, np.ndarray]) -> pa.Table:
        wording, langs = word_surprise(docs, known, ranges), np.array(docs["lang"].to_pylist(), object)
        parts = []
        for first, data, rows in K.text_slices(docs["text"]):
            size = len(rows) - 1
            out, lang = text_measures(data, rows), langs[first:first + size]
            surprise = np.zeros(len(data))
            of_byte = np.repeat(np.arange(size), np.diff(rows))
            for name in set(lang):
                model = shared.value.get(name)
                at = np.flatnonzero((lang == name)[of_byte])
                if model is not None and len(at):
                    surprise[at] = -model.log_probs(ngram_keys(data, rows, model.order)[at])
            out["log_perplexity"] = np.bincount(of_byte, surprise, size) / np.maximum(np.diff(rows), 1)
            parts.append(pa.table({name: out[name] for name in _COMPUTED}))
        return (pa.concat_tables(parts).add_column(0, "lang", docs["lang"]).add_column(0, "doc_id", docs["doc_id"])
                .append_column("word_log_perplexity", pa.array(wording)))

    return (blocks.groupBy("block").cogroup(corpus_counts(blocks, ranges).groupBy("block")).applyInArrow(score, _MEASURES))


def quality_rules(docs: DataFrame, band_reach: float = BAND_REACH) -> DataFrame:
    """Judge every document (doc_id, text, lang) by text rules and its language's perplexity bands.

    Returns one row per input row: its counts, ``log_perplexity`` (per
    character), the band for its length (``low``, ``high``), ``word_log_perplexity``
    (per word), its limit (``word_high``), ``base_failed`` and ``kept``.
    ``base_failed`` holds for fewer than ten words, or when over 20 % of the
    words lie in five-word windows that occur again in the text.

    A null or empty text has no words, so it fails.  Documents without a
    language share one model.  Repeated rows are judged alike, each on its
    own.  An empty table gives an empty result, and other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = spread(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang"))
    path = scratch_path(spark, "quality")
    measure(docs, fit_models(docs)).write.parquet(path)
    measured = spark.read.parquet(path).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    judged = measured.filter(~F.col("base_failed"))
    scores = ("log_perplexity", "word_log_perplexity")
    middles = judged.groupBy(F.col("lang").alias("band_lang")).agg(*(F.percentile_approx(c, 0.5, 10_000).alias(f"middle_{c}") for c in scores))
    stray = F.sqrt(1 / F.greatest("word_chars", F.lit(1)) + 1 / SETTLED_CHARS)
    quartiles = (judged.join(F.broadcast(middles), judged["lang"] == middles["band_lang"]).groupBy("band_lang", *(f"middle_{c}" for c in scores))
                 .agg(*(F.percentile_approx((F.col(c) - F.col(f"middle_{c}")) / stray, [0.25, 0.5, 0.75], 10_000).alias(f"q_{c}") for c in scores)))

    def limit(score: str, side: int) -> F.Column:
        q = F.col(f"q_{score}")
        reach = band_reach * F.greatest(F.abs(q[1 + side] - q[1]), F.lit(MIN_SPREAD))
        return F.col(f"middle_{score}") + (q[1] + side * reach) * stray

    # One row a language, as many as the models that every worker holds already.
    return (measured.join(F.broadcast(quartiles), measured["lang"] == quartiles["band_lang"], "left")
            .withColumn("low", limit("log_perplexity", -1)).withColumn("high", limit("log_perplexity", 1))
            .withColumn("word_high", limit("word_log_perplexity", 1))
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("log_perplexity").between(F.col("low"), F.col("high"))
                                                                   & (F.col("word_log_perplexity") <= F.col("word_high")), F.lit(True)))
            .drop(*quartiles.columns, "lang"))
