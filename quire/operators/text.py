"""Text normalisation jobs over a ``(doc_id, text)`` table.

Token lists stay arrays inside each document's row for as long as possible:
tokenising, stop-word removal and stemming are row-local (no shuffle), and
positions come from ``posexplode`` only when rows are emitted.  Tables with one
row a word are saved before tokens are joined to them, so that Spark can split
a very common word over several tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from quire.functions import text as T
from quire.session import saved, ship_package


def with_tokens(docs: DataFrame, text_col: str = "text", out: str = "tokens") -> DataFrame:
    return docs.withColumn(out, T.tokenize(F.col(text_col)))


def explode_tokens(df: DataFrame, tokens_col: str, key: str = "doc_id", name: str = "token") -> DataFrame:
    """One row per ``(key, pos, token)``; NULL or empty arrays give no rows.

    The outer generator plus a filter on its output keeps the optimiser from
    inferring a ``size(tokens) > 0`` filter and pushing that copy of the
    tokenizer below an earlier repartition, into the scan's tasks.
    """
    return (df.select(key, F.posexplode_outer(tokens_col).alias("pos", name))
              .where(F.col("pos").isNotNull())
              .select(key, F.col("pos").cast("int").alias("pos"), name))


def explode_terms(df: DataFrame, keys: list[str], array_col, name: str = "term") -> DataFrame:
    """One row per element of ``array_col`` with ``keys`` (see :func:`explode_tokens`)."""
    return df.select(*keys, F.explode_outer(array_col).alias(name)).where(F.col(name).isNotNull())


def tokenize(docs: DataFrame) -> DataFrame:
    return explode_tokens(with_tokens(docs), "tokens")


def without_words(rows: DataFrame, words: DataFrame, col: str = "token", key: str = "doc_id") -> DataFrame:
    """Drop the token rows listed in ``words.word`` (exact match) and number the rest anew, in order."""
    from pyspark.sql import Window
    kept = rows.join(words.select(F.col("word").alias(col)), col, "left_anti")
    w = Window.partitionBy(key).orderBy("pos")
    return kept.withColumn("pos", (F.row_number().over(w) - 1).cast("int")).select(key, "pos", col)


def remove_stopwords(docs: DataFrame, stop_words: DataFrame) -> DataFrame:
    return without_words(tokenize(docs), stop_words)


def stem_array_udf(algorithm: str):
    """Arrow UDF stemming every token of an ``array<string>`` column.

    Tokens stay in Arrow arrays: only a batch's distinct words become Python
    strings and are stemmed, and no token is shuffled.
    """
    from pyspark.sql.functions import arrow_udf

    @arrow_udf(ArrayType(StringType()))
    def stem(arrays: pa.Array) -> pa.Array:
        from quire.functions.stemmers import STEMMERS
        f = STEMMERS[algorithm]
        words = arrays.flatten().dictionary_encode()
        stems = pa.array([f(t) for t in words.dictionary.to_pylist()], pa.string()).take(words.indices)
        sizes = pc.fill_null(pc.list_value_length(arrays), 0).to_numpy(zero_copy_only=False)
        offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
        return pa.ListArray.from_arrays(offsets, stems, mask=arrays.is_null())

    return stem


def stem_tokens(docs: DataFrame, algorithm: str = "porter") -> DataFrame:
    ship_package(docs.sparkSession)
    tok = with_tokens(docs).withColumn("stems", stem_array_udf(algorithm)(F.col("tokens")))
    return explode_tokens(tok, "stems", name="stem")


def preprocess(docs: DataFrame, stop_words: DataFrame | None = None, stemmer: str | None = "porter",
               lemmas: DataFrame | None = None) -> DataFrame:
    """Tokenise, optionally stem, optionally lemmatise, then drop stop words.

    The order matters and is kept: stop words are removed last, so a stem
    such as ``wa`` (from ``was``) survives.  ``lemmas`` is a token→lemma
    table from :func:`lemma_table`.
    """
    ship_package(docs.sparkSession)
    df = with_tokens(docs)
    if stemmer:
        df = df.withColumn("tokens", stem_array_udf(stemmer)(F.col("tokens")))
    rows = explode_tokens(df, "tokens")
    if lemmas is not None:
        rows = rows.join(lemmas, "token", "left").select(
            "doc_id", "pos", F.coalesce("lemma", "token").alias("token"))
    return rows if stop_words is None else without_words(rows, stop_words)


# ---------------------------------------------------------------- lemmas

# Noun suffix swaps tried when a word has no listed exception (suffix, replacement).
NOUN_SUFFIX_SWAPS = [("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"),
                     ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y")]


def lemma_table(words: DataFrame, lexicon: DataFrame, exceptions: DataFrame) -> DataFrame:
    """``(token, lemma)`` for each distinct word in ``words.token``.

    Candidates are the word itself plus its listed exceptions, or else its
    suffix swaps; the shortest candidate found in the lexicon wins, ties by
    code point; with none found the word stays.  Works on the distinct
    vocabulary, so each word is resolved once however often it occurs.
    """
    vocab = words.select("token").where(F.col("token").isNotNull()).distinct()
    exc = exceptions.select(F.col("form").alias("token"), F.col("lemma").alias("_exc"))
    t = F.col("token")
    swaps = [F.when(t.endswith(suf) & (F.length(t) >= len(suf)),
                    F.concat(F.expr(f"substring(token, 1, length(token) - {len(suf)})"), F.lit(rep)))
             for suf, rep in NOUN_SUFFIX_SWAPS]
    cands = (vocab.join(exc, "token", "left")
                  .select("token", F.explode(F.array_distinct(F.filter(
                      F.concat(F.array(t),
                               F.when(F.col("_exc").isNotNull(), F.array(F.col("_exc")))
                                .otherwise(F.array(*swaps))),
                      lambda c: c.isNotNull()))).alias("cand")))
    lex = lexicon.select(F.col("lemma").alias("cand")).distinct()
    found = cands.join(lex, "cand", "left_semi")
    best = found.groupBy("token").agg(
        F.min(F.struct(F.length("cand").alias("n"), F.col("cand").alias("c")))["c"].alias("lemma"))
    return saved(best, "lemmas")


def lemmatize(docs: DataFrame, lexicon: DataFrame, exceptions: DataFrame) -> DataFrame:
    rows = tokenize(docs)
    lemmas = lemma_table(rows, lexicon, exceptions)
    return (rows.join(lemmas, "token", "left")
                .select("doc_id", "pos", F.coalesce("lemma", "token").alias("lemma")))


def preprocess_lemmas(docs: DataFrame, lexicon: DataFrame, exceptions: DataFrame,
                      stop_words: DataFrame) -> DataFrame:
    rows = tokenize(docs)
    lemmas = lemma_table(rows, lexicon, exceptions)
    lem = rows.join(lemmas, "token", "left").select(
        "doc_id", "pos", F.coalesce("lemma", "token").alias("token"))
    return without_words(lem, stop_words)


# ---------------------------------------------------------------- other text jobs

def count_substrings(docs: DataFrame, needles, force_lower: bool = False) -> DataFrame:
    """One row per ``(doc_id, needle)`` with its non-overlapping count."""
    return docs.select("doc_id", F.inline_outer(T.count_substrings(F.col("text"), list(needles), force_lower)))


def concat_text(docs: DataFrame, group: str = "source", order: str = "doc_id") -> DataFrame:
    """Texts of each group in ``order`` order, joined with no separator.

    NULL and empty texts are skipped; a group with none gives ''.  The
    concatenation of a group is, by definition, one value; it is built from
    per-group sorted arrays after a partially aggregated shuffle.
    """
    keep = F.col("text").isNotNull() & (F.col("text") != "")
    parts = docs.groupBy(group).agg(
        F.array_sort(F.collect_list(F.when(keep, F.struct(F.col(order).alias("o"), F.col("text").alias("t")))))
         .alias("parts"))
    return parts.select(group, F.size("parts").cast("long").alias("n_docs"),
                        F.array_join(F.transform("parts", lambda p: p["t"]), "").alias("text"))


def duplicate_texts(docs: DataFrame) -> DataFrame:
    """Groups of documents whose texts match ignoring case and white space.

    Documents are grouped by digests of the normalised text (SHA-256 and
    MD5 together), so the shuffle carries 48 bytes per document, not texts.
    """
    sig = T.whitespace_signature(F.col("text"))
    keyed = (docs.where(F.col("text").isNotNull())
                 .select("doc_id", sig.alias("_sig"))
                 .where(F.col("_sig") != "")
                 .select("doc_id", F.sha2("_sig", 256).alias("_digest"), F.md5("_sig").alias("_check")))
    groups = keyed.groupBy("_digest", "_check").agg(
        F.min("doc_id").alias("group_id"), F.count(F.lit(1)).alias("n_docs"),
        F.array_sort(F.collect_list("doc_id")).alias("doc_ids"))
    return groups.where(F.col("n_docs") >= 2).select("group_id", "n_docs", "doc_ids")


# DuckDB statement of the tokenizer, the base of the text oracles below.
TOKENS_SQL = r"""
    WITH cleaned AS (
        SELECT doc_id, regexp_replace(regexp_replace(text, '(?i)n''t\b|''(s|m|d|ll|re|ve)\b', ' ', 'g'),
                                      '[,;:@#$%&?!*()\[\]{}<>"]|--|\.{2,}', ' ', 'g') AS s
        FROM doc_texts WHERE text IS NOT NULL),
    parts AS (
        SELECT doc_id, list_transform(regexp_split_to_array(s, '[ \t\n\x0B\f\r]+'),
                                      lambda p: regexp_replace(p, '^''+|''*\.?''*$', '', 'g')) AS ps
        FROM cleaned),
    kept AS (
        SELECT doc_id, list_transform(list_filter(ps, lambda p: regexp_full_match(p, '\p{L}+')), lambda p: lower(p)) AS toks
        FROM parts)
    SELECT doc_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token FROM kept
"""

_LEMMAS_SQL = f"""
    WITH t AS ({TOKENS_SQL}),
         v AS (SELECT DISTINCT token FROM t),
         swaps AS (SELECT * FROM (VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'),
                                         ('ches', 'ch'), ('shes', 'sh'), ('men', 'man'), ('ies', 'y')) s(suf, rep)),
         cands AS (
            SELECT token, token AS cand FROM v
            UNION ALL SELECT v.token, e.lemma FROM v JOIN lemma_exceptions e ON e.form = v.token
            UNION ALL SELECT v.token, left(v.token, length(v.token) - length(suf)) || rep
              FROM v, swaps WHERE ends_with(v.token, suf)
                AND v.token NOT IN (SELECT form FROM lemma_exceptions)),
         best AS (SELECT token, arg_min(cand, (length(cand), cand COLLATE "C")) AS lemma
                  FROM cands WHERE cand IN (SELECT lemma FROM lexicon) GROUP BY token)
    SELECT t.doc_id, t.pos, coalesce(best.lemma, t.token) AS lemma FROM t LEFT JOIN best USING (token)
"""

ORACLE_SQL = {
    "tokenize": TOKENS_SQL,
    "lemmatize": _LEMMAS_SQL,
    "preprocess_lemmas": f"""
        SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY pos) - 1 AS INTEGER) AS pos,
               lemma AS token
        FROM ({_LEMMAS_SQL}) WHERE lemma NOT IN (SELECT word FROM stop_words)""",
    "count_substrings": """
        SELECT doc_id, needle, CAST(CASE WHEN needle = '' THEN length(text) + 1
               ELSE (length(text) - length(replace(text, needle, ''))) // length(needle) END AS BIGINT) AS count
        FROM doc_texts, (SELECT unnest(['form', 'Form', 'signature', '____', '$', '.', 'é', '']) AS needle)""",
    "count_substrings_lower": """
        SELECT doc_id, needle, CAST(CASE WHEN needle = '' THEN length(lower(text)) + 1
               ELSE (length(lower(text)) - length(replace(lower(text), needle, ''))) // length(needle) END AS BIGINT)
               AS count
        FROM doc_texts, (SELECT unnest(['form', 'Form', 'signature', '____', '$', '.', 'é', '']) AS needle)""",
    "concat_text": """
        SELECT source, count(CASE WHEN text <> '' THEN 1 END) AS n_docs,
               coalesce(string_agg(CASE WHEN text <> '' THEN text END, '' ORDER BY doc_id), '') AS text
        FROM doc_texts GROUP BY source""",
    "remove_stopwords": f"""
        SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY pos) - 1 AS INTEGER) AS pos, token
        FROM ({TOKENS_SQL}) t WHERE token NOT IN (SELECT word FROM stop_words)""",
}
