"""Named-entity mentions: gazetteer phrases and pattern-based tagging.

Gazetteer matching runs entirely in Spark: the phrase list becomes one regex
that branches where phrases differ and prefers the longest, guarded so a match starts and ends at a letter/digit boundary.  Every
match is wrapped in marker characters with one ``regexp_replace``; splitting
on the markers leaves text and matches alternating, and prefix sums of their
lengths give 0-based code-point offsets.  Leftmost-longest, non-overlapping
scanning is exactly how a regex engine walks the text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql.types import ArrayType

from quire.schemas import MENTION

_MARK = "\ufdd0"  # a Unicode noncharacter: never part of real text

# Pattern-tagged entity kinds of the offline tagger, tried in this order.
PATTERN_ENTITIES = [
    ("EMAIL", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"),
    ("URL", r"https?://[^\s<>\"]+|www\.[^\s<>\"]+"),
    ("MONEY", r"\$\s?\d[\d,]*(?:\.\d+)?"),
    ("DATE", r"\d{1,2}/\d{1,2}/\d{2,4}|\d{4}-\d{2}-\d{2}|(?:January|February|March|April|May|June|July|"
             r"August|September|October|November|December) \d{1,2}, \d{4}"),
    ("NUMBER", r"\d+(?:[.,]\d+)*"),
]


def _java_quote(s: str) -> str:
    return "\\Q" + s.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def phrase_labels(gazetteer: DataFrame) -> list[tuple[str, str]]:
    """``(phrase, label)`` with one label per phrase (the first by code point)."""
    labels = gazetteer.where(F.col("phrase").isNotNull() & (F.col("phrase") != "")) \
        .groupBy("phrase").agg(F.min("ner").alias("ner"))
    return sorted(((r["phrase"], r["ner"]) for r in labels.collect()), key=lambda p: (-len(p[0]), p[0]))


def phrase_tree(phrases: list[str]) -> str:
    """One regex for all phrases, longest match first, that shares their common beginnings.

    Its cost at a position follows the phrases' length, not their number.
    """
    if not phrases:
        return ""
    heads: dict[str, list[str]] = {}
    for p in phrases:
        if p:
            heads.setdefault(p[0], []).append(p[1:])
    branches = []
    for head, rest in sorted(heads.items()):
        start = len(os.path.commonprefix(rest))
        branches.append(_java_quote(head + rest[0][:start]) + phrase_tree(sorted({r[start:] for r in rest} - ({""} if len(rest) == 1 else set()))))
    body = f"(?:{'|'.join(branches)})" if branches else ""
    return body + "?" if branches and "" in phrases else body


def phrase_pattern(phrases: list[str]) -> str:
    """Phrases bounded by non-alphanumeric characters or the text's ends."""
    return f"(?<![\\p{{L}}\\p{{Nd}}]){phrase_tree(sorted(set(phrases)))}(?![\\p{{L}}\\p{{Nd}}])"


def matches_with_offsets(text: Column, pattern: str) -> Column:
    """``array<struct<text, begin, end>>`` of the pattern's matches, left to right."""
    marked = F.regexp_replace(text, pattern, f"{_MARK}$0{_MARK}")
    parts = F.split(marked, _MARK, -1)
    lengths = F.transform(parts, lambda p: F.length(p))
    # ends[i] = total length of parts 0..i (a running sum over a short array)
    ends = F.aggregate(lengths, F.array().cast("array<int>"),
                       lambda acc, n: F.concat(acc, F.array(
                           F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0)) + n)))
    zipped = F.arrays_zip(parts.alias("t"), lengths.alias("n"), ends.alias("e"))
    # Odd positions (1, 3, ...) of the split are the matches.
    return F.transform(F.filter(zipped, lambda z, i: i % 2 == 1),
                       lambda z: F.struct(z["t"].alias("text"), (z["e"] - z["n"]).alias("begin"),
                                          z["e"].alias("end")))


def gazetteer_mentions(docs: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """One row per ``(doc_id, begin)`` mention of a listed phrase."""
    pairs = phrase_labels(gazetteer)
    if not pairs:
        return docs.sparkSession.createDataFrame([], "doc_id long, begin int, end int, text string, ner string")
    pattern = phrase_pattern([p for p, _ in pairs])
    labels = docs.sparkSession.createDataFrame(pairs, "text string, ner string")
    found = (docs.select("doc_id", F.inline_outer(matches_with_offsets(F.col("text"), pattern)))
                 .where(F.col("text").isNotNull()))
    return (found.join(labels, "text")
                 .select("doc_id", F.col("begin").cast("int"), F.col("end").cast("int"), "text", "ner"))


def entity_label_counts(mentions: DataFrame, docs: DataFrame) -> DataFrame:
    with_source = mentions.join(docs.select("doc_id", "source"), "doc_id")
    return with_source.groupBy("source", "ner").agg(
        F.count(F.lit(1)).alias("n_mentions"),
        F.countDistinct("doc_id").alias("n_docs"),
        F.countDistinct("text").alias("n_phrases"))


def first_sentence(text: Column) -> Column:
    """Text up to and including the first sentence end (. ! ? followed by space or end)."""
    head = F.regexp_extract(text, r"(?s)^(.*?[.!?])(?=\s|$)", 1)
    return F.when(head != "", head).otherwise(text)


def tag_entities(text: Column, phrases: list[tuple[str, str]] | None = None,
                 scope: str = "first_sentence") -> Column:
    """Mentions ``array<struct<text, ner, begin, end>>`` found by patterns and phrases.

    The offline tagger: e-mail addresses, URLs, money, dates and numbers by
    pattern, and listed phrases with their labels; at each position the
    leftmost, longest match wins.  NULL or blank text gives NULL.
    """
    span = first_sentence(text) if scope == "first_sentence" else text
    kinds = list(PATTERN_ENTITIES)
    if phrases:
        by_len = sorted(phrases, key=lambda p: (-len(p[0]), p[0]))
        kinds = [(label, _java_quote(p)) for p, label in by_len] + kinds
    # One named group per alternative would need group names from data; instead
    # match the union, then label each match by the first alternative it equals.
    union = "|".join(f"(?:{p})" for _, p in kinds)
    pattern = f"(?<![\\p{{L}}\\p{{Nd}}])(?:{union})(?![\\p{{L}}\\p{{Nd}}])"
    found = matches_with_offsets(span, pattern)

    def label(m):
        expr = F.lit(None).cast("string")
        for name, p in reversed(kinds):
            expr = F.when(m["text"].rlike(f"^(?:{p})$"), F.lit(name)).otherwise(expr)
        return expr

    mentions = F.transform(found, lambda m: F.struct(m["text"].alias("text"), label(m).alias("ner"),
                                                     m["begin"].cast("int").alias("begin"),
                                                     m["end"].cast("int").alias("end")))
    return F.when(F.trim(F.coalesce(text, F.lit(""))) == "",
                  F.lit(None).cast(ArrayType(MENTION))).otherwise(mentions)


def extract_entities(docs: DataFrame, gazetteer: DataFrame | None = None) -> DataFrame:
    phrases = phrase_labels(gazetteer) if gazetteer is not None else None
    return docs.select("doc_id", tag_entities(F.col("text"), phrases).alias("nlp"))



def tag_with(docs: DataFrame, tagger, text_col: str = "text", out: str = "nlp") -> DataFrame:
    """Run a caller's tagger over ``text_col`` in Arrow batches (``mapInPandas``).

    ``tagger`` maps one text to a list of ``{"text", "ner", "begin", "end"}``
    dictionaries (or None).  A tagger that raises on a row yields NULL for
    that row only, so one bad text never fails the task.
    """
    from pyspark.sql.types import StructField, StructType
    schema = StructType(list(docs.schema.fields) + [StructField(out, ArrayType(MENTION))])

    def run(frames):
        for pdf in frames:
            tags = []
            for t in pdf[text_col]:
                try:
                    got = tagger(t) if t is not None and str(t).strip() else None
                except Exception:
                    got = None
                tags.append(None if got is None else [
                    {"text": m.get("text"), "ner": m.get("ner"), "begin": m.get("begin"), "end": m.get("end")}
                    for m in got])
            yield pdf.assign(**{out: tags})

    return docs.mapInPandas(run, schema)
