"""Document-term features: vocabulary, count, TF-IDF and hashed vectors, rankings.

Everything is a long, sparse table ``(doc_id, term, value)``: the document-term
matrix is never made dense.  Shuffles happen only at changes of key:
``(doc_id, term)`` for counts (added up within each row first), ``term`` for document
frequencies, and ``doc_id`` for row norms.

Tables with one row a term are saved before term counts are joined to them:
between two stored tables Spark splits a term that holds most of the rows over
several tasks, which it doesn't do while one side is still being grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.operators.ids import dense_ids
from quire.operators.text import explode_terms, preprocess
from quire.session import saved

HASH_FEATURES = 1 << 20


def doc_terms(docs: DataFrame, min_len: int = 2, **normalise) -> DataFrame:
    """``(doc_id, term, count)`` from each document's own tokens (length >= min_len).

    ``normalise`` takes ``stop_words``, ``stemmer`` and ``lemmas`` as
    :func:`quire.operators.text.preprocess` does.
    """
    if normalise:
        rows = preprocess(docs, **{"stemmer": None, **normalise}).where(F.length("token") >= min_len)
        return rows.groupBy("doc_id", F.col("token").alias("term")).agg(F.count(F.lit(1)).alias("count"))
    words = F.filter(T.tokenize(F.col("text")), lambda t: F.length(t) >= min_len)
    return _counted(docs, words)


def _counted(docs: DataFrame, words) -> DataFrame:
    """``(doc_id, term, count)`` of an array of words; rows with the same id are one document.

    Words are counted within their row, and rows are dealt out before equal
    ids are added up.  Grouping them where texts are read would hold the terms
    of all texts of a task in memory.
    """
    rows = explode_terms(docs, ["doc_id"], T.word_counts(words), "counted").select("doc_id", "counted.*")
    return rows.repartition("doc_id", "term").groupBy("doc_id", "term").agg(F.sum("count").alias("count"))


def _idf(n_docs, df_col) -> F.Column:
    return F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + df_col)) + F.lit(1.0)


def fit_vocabulary(docs: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Every term with its code-point-order id, document frequency, total count and IDF."""
    counts = counts if counts is not None else doc_terms(docs)
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    stats = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("count").alias("cf"))
    vocab = dense_ids(stats, ["term"], "term_id")
    return vocab.select("term", F.col("term_id").cast("int").alias("term_id"),
                        F.col("df").cast("long").alias("df"), F.col("cf").cast("long").alias("cf"),
                        _idf(n_docs, F.col("df")).alias("idf"))


def count_vectors(docs: DataFrame, vocab: DataFrame | None = None, **normalise) -> DataFrame:
    """Counts per document and term; ``normalise`` as in :func:`doc_terms`."""
    counts = doc_terms(docs, **normalise)
    if vocab is None:
        # The counts feed both the vocabulary (its own job) and the output.
        counts = saved(counts, "term_counts")
        vocab = dense_ids(counts.groupBy("term").agg(F.sum("count").alias("cf")).select("term"),
                          ["term"], "term_id")
    return counts.join(vocab.select("term", "term_id"), "term").select(
        "doc_id", "term", F.col("term_id").cast("int").alias("term_id"), "count")


def l2_normalise(df: DataFrame, value: str, out: str, key: str = "doc_id") -> DataFrame:
    """Divide each row's value by its document's L2 norm (one shuffle by ``key``)."""
    w = Window.partitionBy(key)
    norm = F.sqrt(F.sum(F.col(value) * F.col(value)).over(w))
    return df.withColumn(out, F.when(norm > 0, F.col(value) / norm))


def tfidf_vectors(docs: DataFrame, counts: DataFrame | None = None, **normalise) -> DataFrame:
    """Smoothed, L2-normalised TF-IDF per ``(doc_id, term)``; ``normalise`` as in :func:`doc_terms`."""
    counts = counts if counts is not None else saved(doc_terms(docs, **normalise), "term_counts")
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    idf = saved(counts.groupBy("term").agg(_idf(n_docs, F.count(F.lit(1))).alias("idf")), "term_weights")
    raw = counts.join(idf, "term").withColumn("_w", F.col("count") * F.col("idf"))
    return l2_normalise(raw, "_w", "tfidf").select("doc_id", "term", "tfidf")


def tfidf_vectors_compat(docs: DataFrame) -> DataFrame:
    """TF-IDF by the legacy rules behind earlier scrape runs' feature files.

    The vocabulary and "document" frequencies come from the flat token list
    of the whole corpus (each token counts as a document), while term
    frequencies come from the raw-text analyser.
    """
    tokens = explode_terms(docs, [], T.tokenize(F.col("text")))
    n_tokens = tokens.select(F.count(F.lit(1))).scalar()
    vocab = saved(tokens.where(F.length("term") >= 2).groupBy("term")
                        .agg(_idf(n_tokens, F.count(F.lit(1))).alias("idf")), "term_weights")
    counts = _counted(docs, T.analysed_words(F.col("text")))
    raw = counts.join(vocab, "term").withColumn("_w", F.col("count") * F.col("idf"))
    return l2_normalise(raw, "_w", "tfidf").select("doc_id", "term", "tfidf")


def hash_vectors(docs: DataFrame, n_features: int = HASH_FEATURES, **normalise) -> DataFrame:
    """Signed feature hashing of tokens into ``n_features`` buckets, L2-normalised.

    bucket = first 8 hex digits of MD5 mod n_features; the sign is + when
    the 9th hex digit is 0-7.  Buckets summing to zero are dropped.
    ``normalise`` is as in :func:`doc_terms`.
    """
    toks = doc_terms(docs, **normalise)
    h = F.md5(F.col("term"))
    hashed = toks.select(
        "doc_id",
        F.pmod(F.conv(F.substring(h, 1, 8), 16, 10).cast("long"), F.lit(n_features)).cast("int").alias("bucket"),
        F.when(F.substring(h, 9, 1) < "8", F.lit(1)).otherwise(F.lit(-1)).alias("sign"), "count")
    sums = hashed.groupBy("doc_id", "bucket").agg(F.sum(F.col("sign") * F.col("count")).alias("_v")).where(F.col("_v") != 0)
    return l2_normalise(sums, "_v", "value").select("doc_id", "bucket", "value")


def normalized_vectors(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Counts with term ids in code-point order and TF-IDF weights, from saved ``counts`` (see :func:`doc_terms`)."""
    ids = dense_ids(counts.select("term").distinct(), ["term"], "term_id")
    return (counts.join(tfidf_vectors(docs, counts), ["doc_id", "term"]).join(ids, "term")
                  .select("doc_id", "term", F.col("term_id").cast("int").alias("term_id"), "count", "tfidf"))


def corpus_phrases(docs: DataFrame, stop_words: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` two-word phrases whose words meet far more often than chance (log-likelihood ratio)."""
    words = T.tokenize(F.col("text"))
    pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)),
                       lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")))
    counts = saved(explode_terms(docs, [], pairs, "pair").groupBy("pair.first_word", "pair.second_word")
                   .agg(F.count("*").alias("n")), "word_pairs")
    total = counts.select(F.sum("n")).scalar().cast("double")
    sides = [saved(counts.groupBy(side).agg(F.sum("n").alias(name)), "word_counts") for side, name in (("first_word", "r"), ("second_word", "c"))]
    table = counts.join(sides[0], "first_word").join(sides[1], "second_word").withColumn("t", total)
    for side in ("first_word", "second_word"):
        table = table.where(F.length(side) >= 2).join(stop_words.select(F.col("word").alias(side)), side, "left_anti")
    n_, r, c, t = (F.col(x).cast("double") for x in ("n", "r", "c", "t"))

    def cell(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    score = 2 * (cell(n_, r * c / t) + cell(r - n_, r * (t - c) / t) + cell(c - n_, (t - r) * c / t) + cell(t - r - c + n_, (t - r) * (t - c) / t))
    order = [F.round(F.log("score"), 6).desc(), F.col("first_word"), F.col("second_word")]
    best = table.where(n_ > r * c / t).withColumn("score", score).where("score > 0").orderBy(*order).limit(n)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "first_word", "second_word", "n", "score")


def term_matrix(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Wide count matrix over a bounded term list: one zero-filled column per term.

    Counted inside each row's token array, so it needs no shuffle and no
    pivot; every input row, NULL text included, gives one output row.
    Column names come from the data, so they are checked for collisions.
    """
    lowered = [t.lower() for t in terms]
    if len(set(lowered)) != len(terms) or "doc_id" in lowered:
        raise ValueError("term columns must be distinct ignoring case and differ from doc_id")
    # Each text is tokenised once; an outer generator keeps Spark from copying the tokenizer into every column.
    found = docs.select("doc_id", F.explode_outer(F.array(F.filter(T.tokenize(F.col("text")), lambda x: x.isin(*terms)))).alias("found"))
    def occurrences(term):
        return F.coalesce(F.size(F.filter("found", lambda x: x == F.lit(term))), F.lit(0)).cast("long")
    cols = [occurrences(t).alias(t) for t in terms]
    return found.select("doc_id", *cols)


def top_terms_corpus(docs: DataFrame, stop_words: DataFrame, n: int = 100) -> DataFrame:
    stats = doc_terms(docs).groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("count").cast("long").alias("cf"))
    # Stop words go once each term is one row, so the join is as small as the vocabulary.
    stats = stats.join(stop_words.select(F.col("word").alias("term")), "term", "left_anti")
    top = stats.orderBy(F.col("df").desc(), F.col("cf").desc(), F.col("term")).limit(n)
    # At most n rows remain, so numbering them in one task is cheap.
    w = Window.orderBy(F.col("df").desc(), F.col("cf").desc(), F.col("term"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "df", "cf")


def top_keywords_per_document(tfidf: DataFrame, k: int = 5) -> DataFrame:
    # Weights that differ by rounding alone are ties, which go by term.
    w = Window.partitionBy("doc_id").orderBy(F.round("tfidf", 12).desc(), F.col("term"))
    return (tfidf.withColumn("rank", F.row_number().over(w).cast("int"))
                 .where(F.col("rank") <= k).select("doc_id", "rank", "term", "tfidf"))


def form_indicative_terms(docs: DataFrame, n: int = 50, min_docs: int = 20) -> DataFrame:
    """Terms that best separate reviewed forms from non-forms (smoothed log-odds)."""
    labelled = docs.where(F.col("form_label").isNotNull())
    n1 = labelled.select(F.count(F.when(F.col("form_label") == 1, 1))).scalar()
    n0 = labelled.select(F.count(F.when(F.col("form_label") == 0, 1))).scalar()
    present = explode_terms(labelled, ["doc_id", "form_label"],
                            F.array_distinct(F.filter(T.tokenize(F.col("text")), lambda t: F.length(t) >= 2)))
    stats = present.groupBy("term").agg(
        F.count(F.when(F.col("form_label") == 1, 1)).alias("df1"),
        F.count(F.when(F.col("form_label") == 0, 1)).alias("df0"))
    lo = (F.log((F.col("df1") + 1) / (n1 - F.col("df1") + 1))
          - F.log((F.col("df0") + 1) / (n0 - F.col("df0") + 1)))
    ranked = (stats.where(F.col("df1") + F.col("df0") >= min_docs).withColumn("log_odds", lo)
                   .orderBy(F.col("log_odds").desc(), F.col("term")).limit(n))
    w = Window.orderBy(F.col("log_odds").desc(), F.col("term"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "term", "df1", "df0", "log_odds")


def approx_distinct_terms(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct terms per source, with exact doc counts."""
    toks = explode_terms(docs, ["source"], F.filter(T.tokenize(F.col("text")), lambda t: F.length(t) >= 2))
    est = toks.groupBy("source").agg(F.approx_count_distinct("term", rsd).cast("double").alias("n_terms_est"))
    n_docs = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"))
    return est.join(n_docs, "source").select("source", "n_docs", "n_terms_est")


#: Terms that a frequent-items sketch tracks: its counts err by 3.5 / 2^17 of all tokens at most.
TRACKED_TERMS = 98_000


def approx_top_terms(docs: DataFrame, support: float = 0.001) -> DataFrame:
    """Terms above ``support`` of all tokens, with approximate counts, in one pass.

    Every task keeps a frequent-items sketch of bounded size, and only
    sketches are merged.  The cut-off lies halfway between the required
    support and half of it, farther from both than a count can err.
    """
    toks = explode_terms(docs, [], T.tokenize(F.col("text")))
    top = toks.agg(F.count("term").alias("total"), F.expr(f"approx_top_k(term, {int(2 / support)}, {TRACKED_TERMS})").alias("top"))
    return (top.select("total", F.inline("top")).where(F.col("count") >= F.col("total") * F.lit(support * 0.75))
               .select(F.col("item").alias("term"), F.col("count").alias("cf_est")))


def _tokens_sql() -> str:
    from quire.operators.text import TOKENS_SQL
    return TOKENS_SQL


def _terms_sql() -> str:
    from quire.operators.text import TOKENS_SQL
    return f"SELECT doc_id, token AS term FROM ({TOKENS_SQL}) WHERE length(token) >= 2"


# DuckDB statements of what the feature jobs return (tests compare with them).
ORACLE_SQL = {
    "fit_vocabulary": f"""
        WITH c AS (SELECT doc_id, term, count(*) AS n FROM ({_terms_sql()}) GROUP BY ALL),
             s AS (SELECT term, count(*) AS df, sum(n) AS cf FROM c GROUP BY term)
        SELECT term, CAST(row_number() OVER (ORDER BY term COLLATE "C") - 1 AS INTEGER) AS term_id,
               CAST(df AS BIGINT) AS df, CAST(cf AS BIGINT) AS cf,
               ln((1 + (SELECT count(*) FROM doc_texts)) / (1 + df)) + 1 AS idf FROM s""",
    "count_vectors": f"""
        WITH c AS (SELECT doc_id, term, count(*) AS n FROM ({_terms_sql()}) GROUP BY ALL),
             v AS (SELECT term, CAST(row_number() OVER (ORDER BY term COLLATE "C") - 1 AS INTEGER) AS term_id
                   FROM (SELECT DISTINCT term FROM c))
        SELECT doc_id, term, term_id, CAST(n AS BIGINT) AS count FROM c JOIN v USING (term)""",
    "tfidf_vectors": f"""
        WITH c AS (SELECT doc_id, term, count(*) AS n FROM ({_terms_sql()}) GROUP BY ALL),
             i AS (SELECT term, ln((1 + (SELECT count(*) FROM doc_texts)) / (1 + count(*))) + 1 AS idf
                   FROM c GROUP BY term),
             w AS (SELECT doc_id, term, n * idf AS w FROM c JOIN i USING (term))
        SELECT doc_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS tfidf FROM w""",
    "term_matrix": f"""
        WITH t AS ({_terms_sql()})
        SELECT d.doc_id,
               CAST(count(CASE WHEN term = 'form' THEN 1 END) AS BIGINT) AS form,
               CAST(count(CASE WHEN term = 'permit' THEN 1 END) AS BIGINT) AS permit,
               CAST(count(CASE WHEN term = 'signature' THEN 1 END) AS BIGINT) AS signature,
               CAST(count(CASE WHEN term = 'applicant' THEN 1 END) AS BIGINT) AS applicant,
               CAST(count(CASE WHEN term = 'fee' THEN 1 END) AS BIGINT) AS fee,
               CAST(count(CASE WHEN term = 'tax' THEN 1 END) AS BIGINT) AS tax
        FROM doc_texts d LEFT JOIN t USING (doc_id) GROUP BY d.doc_id""",
    "top_keywords_per_document": f"""
        WITH c AS (SELECT doc_id, term, count(*) AS n FROM ({_terms_sql()}) GROUP BY ALL),
             i AS (SELECT term, ln((1 + (SELECT count(*) FROM doc_texts)) / (1 + count(*))) + 1 AS idf
                   FROM c GROUP BY term),
             w AS (SELECT doc_id, term, n * idf AS w FROM c JOIN i USING (term)),
             t AS (SELECT doc_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS tfidf FROM w)
        SELECT doc_id, CAST(rank AS INTEGER) AS rank, term, tfidf FROM (
            SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY tfidf DESC, term COLLATE "C") AS rank FROM t)
        WHERE rank <= 5""",
    "form_indicative_terms": f"""
        WITH l AS (SELECT doc_id, form_label FROM doc_texts WHERE form_label IS NOT NULL),
             p AS (SELECT DISTINCT t.doc_id, t.term, l.form_label FROM ({_terms_sql()}) t JOIN l USING (doc_id)),
             s AS (SELECT term, count(CASE WHEN form_label = 1 THEN 1 END) AS df1,
                          count(CASE WHEN form_label = 0 THEN 1 END) AS df0 FROM p GROUP BY term),
             n AS (SELECT count(CASE WHEN form_label = 1 THEN 1 END) AS n1,
                          count(CASE WHEN form_label = 0 THEN 1 END) AS n0 FROM l),
             o AS (SELECT term, df1, df0, ln((df1 + 1) / (n1 - df1 + 1)) - ln((df0 + 1) / (n0 - df0 + 1)) AS log_odds
                   FROM s, n WHERE df1 + df0 >= 20)
        SELECT CAST(row_number() OVER (ORDER BY log_odds DESC, term COLLATE "C") AS INTEGER) AS rank,
               term, CAST(df1 AS BIGINT) AS df1, CAST(df0 AS BIGINT) AS df0, log_odds
        FROM o QUALIFY rank <= 50""",
    "tfidf_vectors_compat": rf"""
        WITH toks AS (SELECT token FROM ({_tokens_sql()})),
             v AS (SELECT token AS term, ln((1 + (SELECT count(*) FROM toks)) / (1 + count(*))) + 1 AS idf
                   FROM toks WHERE length(token) >= 2 GROUP BY token),
             words AS (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{{L}}\p{{N}}_]{{2,}}')) AS term
                       FROM doc_texts WHERE text IS NOT NULL),
             tf AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
             w AS (SELECT doc_id, term, tf * idf AS w FROM tf JOIN v USING (term))
        SELECT doc_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS tfidf FROM w""",
    "hash_vectors": f"""
        WITH h AS (SELECT doc_id, md5(term) AS h FROM ({_terms_sql()})),
             b AS (SELECT doc_id, CAST(('0x' || substr(h, 1, 8))::UBIGINT % 1048576 AS INTEGER) AS bucket,
                          CASE WHEN substr(h, 9, 1) < '8' THEN 1 ELSE -1 END AS sign FROM h),
             s AS (SELECT doc_id, bucket, sum(sign) AS v FROM b GROUP BY ALL HAVING sum(sign) <> 0)
        SELECT doc_id, bucket, v / sqrt(sum(v * v) OVER (PARTITION BY doc_id)) AS value FROM s""",
    "top_terms_corpus": f"""
        WITH t AS (SELECT * FROM ({_terms_sql()}) WHERE term NOT IN (SELECT word FROM stop_words)),
             s AS (SELECT term, count(DISTINCT doc_id) AS df, count(*) AS cf FROM t GROUP BY term)
        SELECT CAST(row_number() OVER (ORDER BY df DESC, cf DESC, term COLLATE "C") AS INTEGER) AS rank,
               term, CAST(df AS BIGINT) AS df, CAST(cf AS BIGINT) AS cf
        FROM s QUALIFY rank <= 100""",
}
