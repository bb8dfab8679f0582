"""Character n-gram models with modified Kneser-Ney smoothing, kept as sorted arrays.

Text bytes fold into 64 symbols, so an n-gram of order 4 is a 24-bit key and a
language's model can never exceed 64**4 entries, however large the corpus.
Spark counts the n-grams of all documents (one partial count per task and
key); the finished arrays are small enough to send to every worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm import kernels as K
from quire.llm.kernels import SPACE

SYMBOLS = 64
BITS = 6
_MARKS = b".,'\"-:;!?()|#*$"


def _fold_bytes() -> np.ndarray:
    """Symbol of each byte: 0 is kept for 'before the text'."""
    fold = np.full(256, 47, np.uint32)                       # any other mark or control
    fold[SPACE] = 1
    fold[10] = 2
    fold[ord("a"):ord("z") + 1] = np.arange(3, 29)
    fold[ord("A"):ord("Z") + 1] = 29
    fold[ord("0"):ord("9") + 1] = 30
    fold[list(_MARKS)] = np.arange(31, 31 + len(_MARKS))
    fold[128:192] = 48 + (np.arange(128, 192) & 15)          # later bytes of a character
    fold[192:] = 46                                          # first byte of a character
    return fold


FOLD = _fold_bytes()


def ngram_keys(data: np.ndarray, rows: np.ndarray, order: int, fold: np.ndarray = FOLD) -> np.ndarray:
    """The key of the n-gram that ends at each byte; symbols before a row's start are 0."""
    symbols = fold[data]
    keys = symbols.copy()
    for k in range(1, order):
        keys[k:] |= symbols[:-k] << np.uint32(BITS * k)
    for k in range(order - 1):
        at = rows[:-1] + k
        at = at[at < rows[1:]]
        keys[at] &= np.uint32((1 << BITS * (k + 1)) - 1)
    return keys


class Counter:
    """Counts of keys in sorted arrays, merged as batches arrive."""

    def __init__(self) -> None:
        self._parts: list[tuple[np.ndarray, np.ndarray]] = []
        self._size = 0

    def add(self, keys: np.ndarray) -> None:
        if len(keys):
            part = np.unique(keys, return_counts=True)
            self._parts.append(part)
            self._size += len(part[0])
            if self._size > 2_000_000:
                self._parts = [self.result()]
                self._size = len(self._parts[0][0])

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        if not self._parts:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        return summed(np.concatenate([k for k, _ in self._parts]), np.concatenate([c for _, c in self._parts]))


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys and add up the counts of equal ones."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first)


def count_ngrams(rows: DataFrame, order: int, fold: np.ndarray = FOLD,
                 trusted: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Character n-gram counts (lang, key, n, doubted) over all rows' text, per lang.

    ``trusted`` takes a slice's bytes and row offsets and says which rows count
    as ``n``; the others count as ``doubted``.  Each task sends one partial
    count per language and key.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[tuple[str, bool], Counter] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for first, data, offsets in K.text_slices(batch.column(0)):
                keys, lang = ngram_keys(data, offsets, order, fold), langs[first:first + len(offsets) - 1]
                sure = trusted(data, offsets) if trusted is not None else np.ones(len(lang), bool)
                of_byte = np.repeat(np.arange(len(lang)), np.diff(offsets))
                for name, kind in {*zip(lang, sure.tolist())} - {(None, True), (None, False)}:
                    counters.setdefault((name, kind), Counter()).add(keys[((lang == name) & (sure == kind))[of_byte]])
        for (name, kind), counter in counters.items():
            keys, counts = counter.result()
            for i in range(0, len(keys), 100_000):
                part = slice(i, i + 100_000)
                yield pa.record_batch([pa.array([name] * len(keys[part]), pa.string()), pa.array(keys[part].astype(np.int32)),
                                       pa.array(counts[part] * kind, pa.int64()), pa.array(counts[part] * (not kind), pa.int64())],
                                      ["lang", "key", "n", "doubted"])

    return (rows.select("text", "lang").mapInArrow(count, "lang string, key int, n long, doubted long")
            .groupBy("lang", "key").agg(F.sum("n").alias("n"), F.sum("doubted").alias("doubted")))


@dataclass(frozen=True)
class NgramModel:
    """``levels[i]`` holds (sorted keys, log-probabilities) of order ``order - i``.

    ``backoff[i]`` holds (sorted contexts, log-weights) used when the n-gram of
    that order is absent.
    """

    order: int
    levels: list[tuple[np.ndarray, np.ndarray]]
    backoff: list[tuple[np.ndarray, np.ndarray]]

    def log_probs(self, keys: np.ndarray) -> np.ndarray:
        """Natural log-probability of the last symbol of each key given the ones before it."""
        out = np.full(len(keys), -np.log(SYMBOLS), np.float64)
        left = np.arange(len(keys))
        weight = np.zeros(len(keys))
        for i, (known, logp) in enumerate(self.levels):
            part = keys[left] & np.uint32((1 << BITS * (self.order - i)) - 1)
            at = np.minimum(np.searchsorted(known, part), max(len(known) - 1, 0))
            hit = known[at] == part if len(known) else np.zeros(len(part), bool)
            out[left[hit]] = logp[at[hit]] + weight[left[hit]]
            left, part = left[~hit], part[~hit]
            if not len(left):
                return out
            contexts, logw = self.backoff[i]
            context = part >> np.uint32(BITS)
            at = np.minimum(np.searchsorted(contexts, context), max(len(contexts) - 1, 0))
            seen = contexts[at] == context if len(contexts) else np.zeros(len(part), bool)
            weight[left[seen]] += logw[at[seen]]
        out[left] = -np.log(SYMBOLS) + weight[left]
        return out


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Discounts for counts 1, 2 and 3 or more (Chen and Goodman), 0.5 at least where they can't be told."""
    n = [float(np.count_nonzero(counts == k)) for k in (1, 2, 3, 4)]
    if min(n) <= 0:
        return np.array([0.0, 0.5, 0.5, 0.5])
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0.0, *(k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3))], [0.0, 0.05, 0.05, 0.05], [0.0, 0.95, 1.95, 2.95])


def fit_kneser_ney(keys: np.ndarray, counts: np.ndarray, order: int) -> NgramModel:
    """Interpolated modified Kneser-Ney from the sorted keys and counts of the highest order."""
    tables = [(keys, counts.astype(np.float64))]
    for k in range(order - 1, 0, -1):                        # how many symbols an n-gram follows
        higher = tables[-1][0]
        tables.append(summed(higher & np.uint32((1 << BITS * k) - 1), np.ones(len(higher))))
    levels, backoff = [], []
    lower: tuple[np.ndarray, np.ndarray] | None = None
    for known, count in reversed(tables):
        discount = _discounts(count)[np.minimum(count, 3).astype(int)]
        context = known >> np.uint32(BITS)
        first = np.flatnonzero(np.concatenate(([True], context[1:] != context[:-1]))) if len(known) else np.zeros(0, int)
        group = np.cumsum(np.concatenate(([0], context[1:] != context[:-1]))) if len(known) else first
        total, kept_back = (np.add.reduceat(x, first) if len(known) else x for x in (count, discount))
        share = kept_back / total
        if lower is None:
            below = np.full(len(known), 1 / SYMBOLS)
        else:
            size = BITS * (len(levels))
            below = np.exp(lower[1][np.searchsorted(lower[0], known & np.uint32((1 << size) - 1))])
        probs = (count - discount) / total[group] + share[group] * below
        lower = (known, np.log(probs))
        levels.append(lower)
        backoff.append((context[first], np.log(share)))
    return NgramModel(order, levels[::-1], backoff[::-1])


def fit_witten_bell(keys: np.ndarray, counts: np.ndarray, order: int) -> NgramModel:
    """A variable-order Markov model: each context mixes with the one a symbol shorter,
    by its number of distinct followers, and unseen n-grams fall back to the longest known context."""
    levels, backoff = [], []
    lower: tuple[np.ndarray, np.ndarray] | None = None
    for k in range(1, order + 1):
        mask = np.uint32((1 << BITS * k) - 1)
        known, count = summed(keys & mask, counts.astype(np.float64))
        context = known >> np.uint32(BITS)
        change = np.concatenate((np.ones(min(len(known), 1), bool), context[1:] != context[:-1]))
        first, group = np.flatnonzero(change), np.cumsum(change) - 1
        total, kinds = (np.add.reduceat(x, first) if len(known) else x for x in (count, np.ones(len(known))))
        below = np.full(len(known), 1 / SYMBOLS) if lower is None else np.exp(lower[1][np.searchsorted(lower[0], known & (mask >> np.uint32(BITS)))])
        lower = (known, np.log((count + kinds[group] * below) / (total + kinds)[group]))
        levels.append(lower)
        backoff.append((context[first], np.log(kinds / (total + kinds))))
    return NgramModel(order, levels[::-1], backoff[::-1])
