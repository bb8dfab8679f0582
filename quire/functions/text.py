"""Column functions over text, all native Spark expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word tokenising in three regex steps (Java regex): contractions' endings,
# then punctuation, become spaces; then words are taken that stand between
# ASCII white space, are made only of letters, and may have apostrophes at
# their edges and one trailing dot, which are left out.  So "don't" gives
# "do", while "re-use", "x2" and "a/b" are dropped whole.
CONTRACTIONS = r"(?iU)(?:n't|'(?:s|m|d|ll|re|ve))\b"
PUNCTUATION = r'[,;:@#$%&?!*()\[\]{}<>"]++|--|\.{2,}'
WORD = r"(?<![^ \t\n\x0B\f\r])'*+(\p{L}++)'*+\.?'*+(?![^ \t\n\x0B\f\r])"
# Words as a default document-term analyser sees them: runs of two or more
# letters, digits or underscores in lowercased text.
ANALYSED_WORD = r"[\p{L}\p{N}_]{2,}"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower(text) -> Column:
    """Lower case, character by character.

    The two letters whose lower case depends on their neighbours or is two
    characters long are replaced first.
    """
    return F.lower(F.translate(_c(text), "Σİ", "σi"))


def tokenize(text) -> Column:
    """Lower-case alphabetic word tokens of a text, in order (``array<string>``).

    NULL text gives NULL.
    """
    t = F.regexp_replace(F.regexp_replace(_c(text), CONTRACTIONS, " "), PUNCTUATION, " ")
    return F.regexp_extract_all(lower(t), F.lit(WORD), 1)


def word_counts(words) -> Column:
    """``array<struct<term, count>>``: each distinct word of an array with its occurrences, in code-point order.

    Equal words stand together once sorted, so a word's count is the distance
    between the ends of its run and the one before.  NULL words give NULL.
    """
    def runs(ordered):
        ends = F.transform(ordered, lambda word, i: F.when(
            ~word.eqNullSafe(F.get(ordered, i + 1)), F.struct(word.alias("term"), (i + 1).alias("end"))))
        return F.filter(ends, lambda run: run.isNotNull())

    def counts(ended):
        return F.transform(ended, lambda run, i: F.struct(
            run["term"].alias("term"), (run["end"] - F.coalesce(F.get(ended, i - 1)["end"], F.lit(0))).cast("long").alias("count")))

    # Arrays of one element give each step's result a name, so that it is worked out once.
    return F.transform(F.transform(F.array(F.sort_array(_c(words))), runs), counts)[0]


def analysed_words(text) -> Column:
    """Raw-text analyser: lowercased runs of 2+ letters, digits or underscores."""
    return F.regexp_extract_all(lower(text), F.lit(ANALYSED_WORD), 0)


def count_substring(text, needle: str) -> Column:
    """Literal, non-overlapping occurrences of ``needle`` scanning left to right.

    ``replace`` removes exactly those occurrences, so the count is the length
    lost divided by the needle's length.  The empty needle counts length + 1.
    """
    t = _c(text)
    if needle == "":
        return (F.length(t) + 1).cast("long")
    removed = F.length(t) - F.length(F.replace(t, F.lit(needle), F.lit("")))
    return (removed / F.lit(len(needle))).cast("long")


def count_substrings(text, needles, force_lower: bool = False) -> Column:
    """``array<struct<needle, count>>`` for the needles, one per needle, in order."""
    t = lower(text) if force_lower else _c(text)
    return F.array(*[F.struct(F.lit(n).alias("needle"), count_substring(t, n).alias("count"))
                     for n in needles])


def _utc_micros(ts) -> Column:
    return F.unix_micros(_c(ts))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    day = F.floor(_utc_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(day)


def time_label(ts, extended: bool = False) -> Column:
    """Run label ``M_D_h_m`` (unpadded, UTC); extended adds ``_s_micro``."""
    us = _utc_micros(ts)
    of_day = F.pmod(us, F.lit(86_400_000_000))
    date = utc_date(ts)
    parts = [F.month(date), F.dayofmonth(date),
             F.floor(of_day / F.lit(3_600_000_000)),
             F.floor(F.pmod(of_day, F.lit(3_600_000_000)) / F.lit(60_000_000))]
    if extended:
        parts += [F.floor(F.pmod(of_day, F.lit(60_000_000)) / F.lit(1_000_000)),
                  F.pmod(us, F.lit(1_000_000))]
    return F.when(_c(ts).isNotNull(), F.concat_ws("_", *[p.cast("long").cast("string") for p in parts]))


def whitespace_signature(text) -> Column:
    """Lowercased text with white-space runs collapsed to one space and trimmed."""
    return F.trim(F.regexp_replace(lower(text), r"(?U)\s+", " "))
