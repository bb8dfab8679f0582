"""Secret scanning: trigram queries pick the texts that each rule's regex is then run on.

Every rule's regex yields a Boolean query over trigrams that any match must
hold.  The index keeps a trigram's postings as one bit per document, beside
the text, so intersecting postings is a bitwise test and no text is moved.
Rules without mandatory trigrams scan every text.  Everything is a Spark
expression, and spans count code points.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from re import _constants as sre
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.parallel import spread


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_app", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
_MOST_STRINGS = 64
_BLOCK = 256
Query = frozenset[frozenset[str]]
ANY: Query = frozenset([frozenset()])


def _strings(parsed) -> set[str] | None:
    """All strings that a parsed regex can match, or None if there are too many."""
    found = {""}
    for op, value in parsed:
        if op is sre.LITERAL:
            choice = {chr(value)}
        elif op is sre.SUBPATTERN:
            choice = _strings(value[3])
        elif op is sre.BRANCH:
            parts = [_strings(p) for p in value[1]]
            choice = None if None in parts else set().union(*parts)
        elif op is sre.IN and all(o is sre.LITERAL for o, _ in value):
            choice = {chr(c) for _, c in value}
        elif op is sre.MAX_REPEAT and value[1] <= 1:
            choice = _strings(value[2])
            choice = choice if choice is None or value[0] else choice | {""}
        else:
            choice = None
        if choice is None or len(found) * len(choice) > _MOST_STRINGS:
            return None
        found = {a + b for a in found for b in choice}
    return found


def _holding(strings: set[str]) -> Query:
    """Texts that hold one of the strings hold all trigrams of one of these sets."""
    sets = {frozenset(s.lower()[i:i + 3] for i in range(len(s) - 2)) for s in strings}
    return frozenset(s for s in sets if not any(t < s for t in sets))


def trigram_query(pattern: str) -> Query:
    """Alternative sets of lower-case trigrams; any text that matches holds all of one set."""
    query, run = ANY, []

    def both(a: Query, b: Query) -> Query:
        joined = {x | y for x in a for y in b}
        return frozenset(s for s in joined if not any(t < s for t in joined)) if len(joined) <= _MOST_STRINGS else a

    for item in [*_parser.parse(pattern), None]:
        longer = None if item is None else _strings([*run, item])
        if longer is not None:
            run.append(item)
            continue
        if run:
            query = both(query, _holding(_strings(run)))
        run = [item] if item is not None and _strings([item]) is not None else []
    return query


def running_total(lengths: Column) -> Column:
    """Totals up to each item of an array, in blocks, so that long arrays aren't copied for every item."""
    zero = F.array(F.lit(0).cast("long"))

    def grown(totals: Column, more: Column) -> Column:
        return F.concat(totals, F.array(F.element_at(totals, -1) + more))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / _BLOCK).cast("int")),
                         lambda b: F.aggregate(F.slice(lengths, b * _BLOCK + 1, _BLOCK), zero, grown))
    offsets = F.aggregate(blocks, zero, lambda totals, block: grown(totals, F.element_at(block, -1)))
    return F.when(F.size(lengths) > 0, F.flatten(F.zip_with(
        blocks, F.slice(offsets, 1, F.size(offsets) - 1),
        lambda block, offset: F.transform(F.slice(block, 2, F.size(block) - 1), lambda x: x + offset)))).otherwise(F.array().cast("array<bigint>"))


def index(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Postings of the rules' trigrams, a bit each, as an array of longs."""
    lower, grams = F.lower(text), _trigrams(rules)
    bits = [F.when(F.contains(lower, F.lit(g)), F.lit(1 << i % 63)).otherwise(F.lit(0)).cast("long") for i, g in enumerate(grams)]
    return F.array(*(sum(bits[i + 1:i + 63], bits[i]) for i in range(0, len(bits), 63)))


def _trigrams(rules: Sequence[Rule]) -> list[str]:
    return sorted({g for r in rules for s in trigram_query(r.pattern) for g in s})


def candidate(postings: Column, rule: Rule, rules: Sequence[Rule] = RULES) -> Column:
    """Whether a text's postings meet the rule's query."""
    grams, wanted = _trigrams(rules), trigram_query(rule.pattern)

    def holds(needed: frozenset[str]) -> Column:
        masks: dict[int, int] = {}
        for g in needed:
            i = grams.index(g)
            masks[i // 63] = masks.get(i // 63, 0) | 1 << i % 63
        out = F.lit(True)
        for word, mask in masks.items():
            out = out & (postings[word].bitwiseAND(F.lit(mask).cast("long")) == mask)
        return out

    out = F.lit(False)
    for needed in sorted(wanted, key=sorted):
        out = out | holds(needed)
    return out


def _matches(text: Column, rule: Rule) -> tuple[Column, Column, Column]:
    """The texts between matches, the matches, and whether each counts."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    counts = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda g: F.length(g) >= rule.least)
    return F.split(text, rule.pattern, -1), found, counts


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans (start, order, end) of a rule's matches: leftmost, not overlapping, long enough."""
    gaps, found, counts = _matches(text, rule)
    size = F.transform(found, lambda m: F.length(m).cast("long"))
    # Ends of the matches are totals of gap and match lengths.
    ends = running_total(F.zip_with(F.transform(F.slice(gaps, 1, F.size(found)), lambda g: F.length(g).cast("long")), size, lambda g, m: g + m))
    spans = F.zip_with(F.arrays_zip(ends.alias("end"), size.alias("size")), counts,
                       lambda s, ok: F.struct((s["end"] - s["size"]).alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), ok.alias("ok")))
    return F.transform(F.filter(spans, lambda s: s["ok"]), lambda s: F.struct(s["start"], s["order"], s["end"]))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Spans of secrets in every text: doc_id and spans, an array of (start, order, end).

    ``order`` is the rule's place in ``rules``; spans go by start, then rule.
    Ends are exclusive.  A null text is empty.  Repeated rows are scanned each
    on their own, an empty table gives an empty result, and other columns are
    ignored.
    """
    rows = spread(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    none = F.array().cast("array<struct<start:bigint,order:int,end:bigint>>")
    held = rows.withColumn("postings", index(F.col("text"), rules))
    for i, rule in enumerate(rules):
        hit = candidate(F.col("postings"), rule, rules) & F.col("text").rlike(rule.pattern)
        held = held.withColumn(f"spans_{i}", F.when(hit, rule_spans(F.col("text"), rule, i)).otherwise(none))
    return held.select("doc_id", F.sort_array(F.concat(*(f"spans_{i}" for i in range(len(rules))))).alias("spans"))


def scan_report(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Counts of the base rules' secrets, a digest of their spans, and all spans as text, for every document."""
    kinds = F.array(*(F.lit(r.kind) for r in rules))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["order"]], s["start"], s["end"])), ",")

    def number(order: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["order"] == order)).cast("long")

    base = F.filter("spans", lambda s: s["order"] < len(BASE_RULES))
    return find_secrets(docs, rules).select(
        "doc_id", *(number(i).alias(f"n_{r.kind}") for i, r in enumerate(BASE_RULES)),
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def redact_documents(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Documents with each secret in their texts replaced by its kind in brackets, rule by rule.

    All rows and columns are kept; ``n_chars``, where there is one, follows the
    text.  A null or empty text stays as it is, and repeated rows are treated
    alike.
    """
    def redacted(text: Column, rule: Rule) -> Column:
        gaps, found, counts = _matches(text, rule)
        shown = F.zip_with(found, counts, lambda m, ok: F.when(ok, F.lit(f"[{rule.kind}]")).otherwise(m))
        return F.array_join(F.flatten(F.zip_with(gaps, F.concat(shown, F.array(F.lit(""))), lambda g, m: F.array(g, m))), "")

    held = docs.select(F.struct("*").alias("row"), "text", index(F.col("text"), rules).alias("postings"))
    for rule in rules:
        hit = candidate(F.col("postings"), rule, rules) & F.col("text").rlike(rule.pattern)
        held = held.withColumn("text", F.when(hit, redacted(F.col("text"), rule)).otherwise(F.col("text")))
    own = {"text": F.col("text"), "n_chars": F.length("text")}
    return held.select(*(own.get(f.name, F.col("row")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema))
