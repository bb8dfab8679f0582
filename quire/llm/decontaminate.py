"""Benchmark decontamination by q-gram filtering and banded alignment.

Two strings within k edits share all but k * q of their q-grams, on diagonals
that drift by k at most.  So shared q-grams are counted along overlapping bands
of diagonals, and every piece of an item that holds as many as that bound is
aligned within its band, wherever in the item it starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm import kernels as K
from quire.operators.parallel import spread
from quire.session import ship_package

Q = 12
#: Any part of an item of this many normalised characters is a leak.
PIECE = 90
#: Edits allowed, as a share of a piece's length.
EDIT_SHARE = 0.05
#: Normalised characters of the benchmark that are searched for at once; a larger one takes more passes.
BLOCK_CHARS = 8_000_000
ALIGNED_AT_ONCE = 4096
#: Pairs of equal q-grams that are held at once, whatever the length of a text and however often it repeats itself.
PAIRS_AT_ONCE = 1_000_000
_FILTER_BITS = 22

_LETTER = np.full(256, 32, np.uint8)
for _range in (range(48, 58), range(97, 123), range(128, 256)):
    _LETTER[list(_range)] = list(_range)
_LETTER[65:91] = np.arange(97, 123)


def normalise(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case ASCII letters, and one blank for each run of marks and white space."""
    data = _LETTER[data]
    blank = data == 32
    keep = ~blank
    keep[1:] |= blank[1:] & ~blank[:-1]
    keep[rows[:-1][rows[:-1] < rows[1:]]] = True
    total = np.zeros(len(data) + 1, np.int64)
    np.cumsum(keep, out=total[1:])
    return data[keep], total[rows]


def qgrams(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q bytes from each position on; the last Q - 1 positions have none."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    code = data.astype(np.uint64)
    for width in (1, 2, 4):
        code = code[:-width] | code[width:] << np.uint64(8 * width)
    more = Q - 8
    return K.mix(code[:-more] ^ K.mix(code[more:]))


@dataclass(frozen=True)
class Probes:
    """Benchmark items as normalised text, and where each of their q-grams stands."""

    items: np.ndarray
    texts: list[np.ndarray]
    grams: np.ndarray
    text_of: np.ndarray
    place: np.ndarray
    seen: np.ndarray


def build_probes(items: list[tuple[int, str]]) -> Probes:
    """Normalise and index items. Those under Q characters prove nothing and are left out."""
    owners, texts = [], []
    for first, data, rows in K.text_slices(pa.array([t for _, t in items], pa.string())):
        data, rows = normalise(data, rows)
        for i, (a, b) in enumerate(zip(rows, rows[1:])):
            text = data[a:b]
            text = text[1 if len(text) and text[0] == 32 else 0:len(text) - (len(text) > 1 and text[-1] == 32)]
            if len(text) >= Q:
                owners.append(items[first + i][0])
                texts.append(text)
    places = [telling_places(t) for t in texts]
    flat = np.concatenate([qgrams(t)[p] for t, p in zip(texts, places)]) if texts else np.zeros(0, np.uint64)
    order = np.argsort(flat, kind="stable")
    seen = np.zeros(1 << _FILTER_BITS, bool)
    seen[flat >> np.uint64(64 - _FILTER_BITS)] = True
    return Probes(np.array(owners, np.int64), texts, flat[order], np.repeat(np.arange(len(texts)), [len(p) for p in places])[order],
                  np.concatenate(places)[order] if texts else np.zeros(0, np.int64), seen)


def telling_places(item: np.ndarray) -> np.ndarray:
    """Places of the q-grams by which every different piece of an item can be found.

    A piece that repeats an earlier one needs none of its own, so an item that
    says the same over and over has few.
    """
    if len(item) <= PIECE:
        return np.arange(len(item) - Q + 1)
    starts = np.arange(len(item) - PIECE + 1)
    first = np.unique(K.span_hashes(item, starts, starts + PIECE), return_index=True)[1]
    edge = np.zeros(len(item) + 1, np.int64)
    np.add.at(edge, first, 1)
    np.add.at(edge, first + PIECE - Q + 1, -1)
    return np.flatnonzero(np.cumsum(edge))


def edit_budget(size: np.ndarray | int) -> np.ndarray | int:
    return np.floor(EDIT_SHARE * np.asarray(size)).astype(np.int64)


def aligned(text: np.ndarray, item: np.ndarray, starts: np.ndarray, size: int, diagonal: int, reach: int) -> np.ndarray:
    """For the piece of ``size`` symbols at each of ``starts`` in ``item``: the fewest edits that turn it
    into a part of ``text``, on diagonals ``diagonal`` to ``diagonal + reach``."""
    begin, end = int(starts.min()), int(starts.max()) + size
    padded = np.zeros(end - begin + reach, np.uint8)
    origin = begin + diagonal
    first, last = max(origin, 0), min(origin + len(padded), len(text))
    if last > first:
        padded[first - origin:last - origin] = text[first:last]
    differs = np.lib.stride_tricks.sliding_window_view(padded, reach + 1) != item[begin:end, None]
    steps = np.arange(reach + 1)
    cost = np.zeros((len(starts), reach + 1), np.int64)      # the part may start on any diagonal
    for i in range(size):
        best = cost + differs[starts - begin + i]            # match or replace
        best[:, :-1] = np.minimum(best[:, :-1], cost[:, 1:] + 1)         # drop a symbol of the piece
        cost = np.minimum.accumulate(best - steps, axis=1) + steps       # skip symbols of the text
    return cost.min(axis=1)


def windows(at: np.ndarray, count: np.ndarray) -> Iterator[slice]:
    """Cut ascending places with ``count`` pairs each into runs of about ``PAIRS_AT_ONCE`` pairs.

    Runs overlap by more than a piece with its edits takes, so each piece lies whole in one of them.
    """
    overlap = 2 * PIECE
    total, first = np.cumsum(count), 0
    while first < len(at):
        before = total[first] - count[first]
        last = max(int(np.searchsorted(total, before + PAIRS_AT_ONCE, "right")), int(np.searchsorted(at, at[first] + 2 * overlap, "right")))
        yield slice(first, last)
        if last >= len(at):
            return
        first = max(first + 1, int(np.searchsorted(at, at[last] - overlap)))


def find_items(data: np.ndarray, rows: np.ndarray, probes: Probes) -> tuple[np.ndarray, np.ndarray]:
    """(row, item) for every item of which a row's text holds any piece within the edit budget."""
    data, rows = normalise(data, rows)
    grams = qgrams(data)
    at = np.flatnonzero(probes.seen[grams >> np.uint64(64 - _FILTER_BITS)])
    low, high = (np.searchsorted(probes.grams, grams[at], side) for side in ("left", "right"))
    at, low, count = at[high > low], low[high > low], (high - low)[high > low]
    hits: set[tuple[int, int]] = set()
    for part in windows(at, count):
        _add_hits(data, rows, probes, at[part], low[part], count[part], hits)
    return tuple(np.array(sorted(hits), np.int64).reshape(-1, 2).T)


def _add_hits(data: np.ndarray, rows: np.ndarray, probes: Probes, at: np.ndarray, low: np.ndarray, count: np.ndarray,
              hits: set[tuple[int, int]]) -> None:
    """Add to ``hits`` what the q-grams at the places ``at`` find; each has ``count`` postings from ``low`` on."""
    posting = np.repeat(low - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
    at = np.repeat(at, count)
    row, item = np.searchsorted(rows, at, "right") - 1, probes.text_of[posting]
    whole = at + Q <= rows[row + 1]
    if hits:                                                 # what was found needs no second look
        known = np.array([r * len(probes.texts) + t for r, t in hits])
        whole &= ~np.isin(row * len(probes.texts) + item, known)
    at, row, item, place = at[whole], row[whole], item[whole], probes.place[posting][whole]
    length = np.array([len(t) for t in probes.texts])
    size = np.minimum(length, PIECE)
    budget = edit_budget(size)
    least = np.maximum(size - Q + 1 - budget * Q, 1)
    # Bands of twice the drift, each overlapping the next by half. Diagonals count from the row's start.
    width = budget[item] + 1
    diagonal = at - rows[row] - place
    spans = []
    for shift in (0, 1):
        band = (diagonal + shift * width) // (2 * width)
        order = np.lexsort((place, band, item, row))
        r, t, b, p = row[order], item[order], band[order], place[order]
        same = (r[1:] == r[:-1]) & (t[1:] == t[:-1]) & (b[1:] == b[:-1])
        fresh = np.concatenate((np.ones(min(len(p), 1), bool), ~same | (p[1:] != p[:-1])))
        r, t, b, p = r[fresh], t[fresh], b[fresh], p[fresh]
        # A piece holds enough q-grams if the one that completes their number still lies in it.
        last = np.arange(len(p)) + least[t] - 1
        inside = last < len(p)
        last = np.minimum(last, len(p) - 1)
        inside &= (r[last] == r) & (t[last] == t) & (b[last] == b) & (p[last] - p <= size[t] - Q)
        r, t, b, p, last = r[inside], t[inside], b[inside], p[inside], p[last[inside]]
        spans.append(np.stack((r, t, (2 * b - shift) * (budget[t] + 1), np.maximum(last - size[t] + Q, 0), np.minimum(p, length[t] - size[t]))))
    spans = np.concatenate(spans, axis=1)
    spans = spans[:, np.lexsort(spans[:3][::-1])]
    change = np.flatnonzero((spans[:3, 1:] != spans[:3, :-1]).any(axis=0)) + 1
    failed = set()                                           # a text that repeats itself is aligned once, not at every repeat
    for group in np.split(spans, change, axis=1) if spans.shape[1] else []:
        r, t, start = group[:3, 0].tolist()
        if (r, t) in hits:
            continue
        edge = np.zeros(length[t] - size[t] + 2, np.int64)
        np.add.at(edge, group[3], 1)
        np.add.at(edge, group[4] + 1, -1)
        support = np.cumsum(edge[:-1])
        starts = np.flatnonzero(support)
        text, reach = data[rows[r]:rows[r + 1]], 2 * int(budget[t]) + 1
        part = text[max(int(starts[0]) + start, 0):max(int(starts[-1]) + int(size[t]) + start + reach, 0)]
        case = hash((t, min(int(starts[0]) + start, 0), starts.tobytes(), part.tobytes()))
        if case in failed:
            continue
        # The piece with most shared q-grams settles most cases; only then are the others worth a look.
        for some in (np.array([support.argmax()]), *np.split(starts, range(ALIGNED_AT_ONCE, len(starts), ALIGNED_AT_ONCE))):
            if (aligned(text, probes.texts[t], some, int(size[t]), start, reach) <= budget[t]).any():
                hits.add((r, t))
                break
        else:
            failed.add(case)


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Probes]:
    """The benchmark's items as probes, a bounded number of characters at a time."""
    held, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").filter("text is not null").toLocalIterator():
        held.append(tuple(row))
        size += len(row[1])
        if size >= BLOCK_CHARS:
            yield build_probes(held)
            held, size = [], 0
    if held:
        yield build_probes(held)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id) for every benchmark item of which a document holds a piece.

    A piece is any 90 characters (or a whole shorter item), compared without case,
    marks and white space, and may differ by one edit in twenty characters.
    Null or empty texts and items match nothing, nor do items of under 12
    characters.  Pairs are distinct; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = spread(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    found = spark.createDataFrame([], "doc_id long, item_id long")
    for probes in benchmark_blocks(benchmark):
        shared = spark.sparkContext.broadcast(probes)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, data, rows in K.text_slices(batch.column(1)):
                    row, item = find_items(data, rows, shared.value)
                    if len(row):
                        yield pa.record_batch([batch.column(0).take(pa.array(first + row)), pa.array(shared.value.items[item])], ["doc_id", "item_id"])

        found = found.unionByName(docs.mapInArrow(search, "doc_id long, item_id long"))
    return found.distinct()


def judge_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document's doc_id with the items it leaks, their number, and kept (none). Rows with equal ids, or with none, are judged together."""
    leaks = (find_leaks(docs, benchmark).groupBy(F.col("doc_id").alias("leaked_id"))
             .agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    return (docs.select("doc_id").join(leaks, F.col("doc_id").eqNullSafe(F.col("leaked_id")), "left")
            .select("doc_id", F.coalesce("items", F.array().cast("array<long>")).alias("items"))
            .select("doc_id", "items", F.size("items").alias("n_items"), (F.size("items") == 0).alias("kept")))
