"""Near-duplicate documents by bottom-k sketches of their word shingles.

1. One hash function orders each document's shingles; the smallest
   ``SKETCH`` are its sketch.  Documents with equal sets become one node.
2. Inverted lists of the ``KEYS`` smallest values bring nodes together.  In
   each list the sketches of two nodes estimate the similarity of their sets,
   and pairs that are clearly apart are ruled out.
3. What is left falls into loose clusters.  Within each, the full sets are
   compared exactly.

Lists and clusters are cut into blocks, and a task compares two blocks as a
matrix product.  It passes on a spanning forest of the links it finds, never
the pairs, so that thousands of near copies cost thousands of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm import kernels as K
from quire.llm.components import connected_components
from quire.operators.parallel import spread
from quire.session import scratch_path, ship_package

SHINGLE = 5
#: Documents are linked when 100 * common >= MIN_PERCENT * union.
MIN_PERCENT = 85
SKETCH = 64
#: Two linked sets share none of their 8 smallest values with probability 0.15 ** 8 at most.
KEYS = 8
#: How far below the threshold a sketch's estimate may lie for its document to be compared in full.
#: By the binomial tail over 64 sampled values, this leaves out fewer than one link in ten million at 80 % or more.
SLACK = 0.32
BLOCK_ROWS = 1024
#: Bits of the filter that spares texts outside all clusters a shuffle: 1 MB, whatever the corpus's size.
FILTER_SLOTS = 1 << 23
BLOCK_SHINGLES = 400_000
_NONE = np.uint32(0xFFFFFFFF)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingle hashes in ascending order, and row offsets.

    A row of fewer than five words has its whole sequence as one shingle.
    """
    data = _LOWER[data]
    starts, ends, word_rows = K.words(data, rows)
    words, row = K.span_hashes(data, starts, ends), K.row_of(word_rows)
    hashes, at = K.window_hashes(words, word_rows, SHINGLE)
    found, owner = [hashes], [row[at]]
    size = np.diff(word_rows)
    for n in range(1, SHINGLE):
        short = np.flatnonzero(size == n)
        if len(short):
            hashes, at = K.window_hashes(words, word_rows, n)
            own = np.searchsorted(at, word_rows[short])
            found.append(K.mix(hashes[own] + np.uint64(n)))
            owner.append(short)
    hashes, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    if len(hashes):
        fresh = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])))
        hashes, owner = hashes[fresh], owner[fresh]
    return hashes, np.searchsorted(owner, np.arange(len(rows)))


def sketch_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a 128-bit fingerprint of the set, the sketch's upper halves, and its smallest values."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, rows in K.text_slices(batch.column(1)):
                hashes, offsets = shingle_sets(data, rows)
                size = np.diff(offsets)
                prints = []
                for salt in (1, 2):
                    total = np.zeros(len(hashes) + 1, np.uint64)
                    np.cumsum(K.mix(hashes + np.uint64(salt)), out=total[1:])
                    prints.append((total[offsets[1:]] - total[offsets[:-1]]).view(np.int64))
                row = K.row_of(offsets)
                rank = np.arange(len(hashes)) - offsets[row]
                low = rank < SKETCH
                sketches = np.full((len(size), SKETCH), _NONE)
                sketches[row[low], rank[low]] = (hashes[low] >> np.uint64(32)).astype(np.uint32)
                low = rank < KEYS
                keys = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(np.minimum(size, KEYS)))).astype(np.int32), pa.array(hashes[low].view(np.int64)))
                raw = pa.py_buffer(sketches.tobytes())
                at = pa.py_buffer((np.arange(len(size) + 1) * SKETCH * 4).astype(np.int32).tobytes())
                yield pa.record_batch([batch.column(0).slice(first, len(size)), pa.array(size.astype(np.int64)), *map(pa.array, prints),
                                       pa.Array.from_buffers(pa.binary(), len(size), [None, at, raw]), keys],
                                      ["doc_id", "n_shingles", "print1", "print2", "sketch", "keys"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, print1 long, print2 long, sketch binary, keys array<long>")


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Consecutive rows with equal values in the first ``keys`` columns."""
    held, last = [], None
    for batch in batches:
        columns = [batch.column(i).to_numpy() for i in range(keys)]
        change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1 if batch.num_rows > 1 else []
        cuts = [0, *change, batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def common_counts(values: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """How many values each two of ``size`` sets share; a set's values are distinct."""
    _, code, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times[code] > 1
    code, owner = code[shared], owner[shared]
    code = np.unique(code, return_inverse=True)[1]
    common = np.zeros((size, size), np.float32)
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    width = 4096
    for first in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        part = slice(*np.searchsorted(code, [first, first + width]))
        held = np.zeros((size, min(width, int(code[-1]) + 1 - first)), np.float32)
        held[owner[part], code[part] - first] = 1
        common += held @ held.T
    return common


def spanning_forest(linked: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each node to the smallest id that it reaches through ``linked``."""
    root = np.full(len(ids), -1)
    for start in np.argsort(ids, kind="stable"):
        if root[start] >= 0:
            continue
        root[start] = start
        edge = np.array([start])
        while len(edge):
            edge = np.flatnonzero(linked[edge].any(axis=0) & (root < 0))
            root[edge] = start
    moved = np.flatnonzero(ids[root] != ids)
    return ids[moved], ids[root[moved]]


def _forests(rows: DataFrame, compare: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Edges (a, b) found by ``compare`` among rows of equal (key, pair); columns: key, pair, node, then compare's."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 2):
            if group.num_rows > 1:
                ends = spanning_forest(compare(group), group.column(2).to_numpy())
                if len(ends[0]):
                    yield pa.record_batch([*map(pa.array, ends)], ["a", "b"])

    return (rows.repartition("key", "pair").sortWithinPartitions("key", "pair")
            .mapInArrow(link, "a long, b long").distinct())


def block_pairs(node: Column, blocks: Column) -> Column:
    """The pairs of blocks that a node takes part in; every two nodes meet in one at least."""
    own = F.pmod(F.xxhash64(node), blocks)
    other = F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda i: i != own)
    return F.when(blocks <= 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(other, lambda i: F.least(i, own) * blocks + F.greatest(i, own)))


def _similar_sketches(least: float) -> Callable[[pa.Table], np.ndarray]:
    def compare(group: pa.Table) -> np.ndarray:
        size = group.num_rows
        sketches = np.frombuffer(b"".join(group.column(3).to_pylist()), np.uint32).reshape(size, SKETCH)
        filled = sketches != _NONE
        common = common_counts(sketches[filled], np.nonzero(filled)[0], size)
        # A sketch shows all of its set up to its largest value, and a set that fits into it whole.
        limit = np.where(filled.all(axis=1), sketches[:, -1], _NONE - np.uint32(1))
        below = np.array([np.searchsorted(s, limit, "right") for s in sketches])
        return common >= least * (below + below.T - common)
    return compare


def _linked_sets(percent: int) -> Callable[[pa.Table], np.ndarray]:
    def compare(group: pa.Table) -> np.ndarray:
        sets = [(first, *shingle_sets(data, rows)) for first, data, rows in K.text_slices(group.column(3))]
        owner = np.concatenate([first + K.row_of(offsets) for first, _, offsets in sets])
        count = np.bincount(owner, minlength=group.num_rows)
        common = common_counts(np.concatenate([h for _, h, _ in sets]), owner, group.num_rows).astype(np.int64)
        return 100 * common >= percent * (count[:, None] + count - common)
    return compare


def likely_in(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is in ``nodes``, and a few others.

    Node ids fall into ``FILTER_SLOTS`` slots, of which one bit each is sent to
    the workers.  So the texts of most other documents are dropped where they
    are read, before a join moves them.
    """
    def slot(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_SLOTS)).cast("int")

    held = np.zeros(FILTER_SLOTS, bool)
    held[nodes.select(slot("node").alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    bits = docs.sparkSession.sparkContext.broadcast(np.packbits(held))

    @F.pandas_udf("boolean")
    def seen(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy()
        return pd.Series(bits.value[at >> 3] >> (7 - (at & 7)) & 1 > 0)

    return docs.filter(seen(slot("doc_id")))


def near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of ``min_percent`` % or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links) and kept (doc_id = component_id), one row per input row.

    ASCII letters compare without case.  A null, empty or blank text has no
    shingles and is linked with nothing.  Repeated rows are one document, so
    they share its verdict.  A row without an id is in no component and is
    kept.  An empty
    table gives an empty result, and other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = spread(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    root = scratch_path(spark, "near_duplicates")
    sketch_documents(docs).write.parquet(f"{root}/sketches")
    sketched = spark.read.parquet(f"{root}/sketches")
    prints = ["n_shingles", "print1", "print2"]
    (sketched.filter("n_shingles > 0 and doc_id is not null").groupBy(*prints)
     .agg(F.min("doc_id").alias("node"), F.first("sketch").alias("sketch"), F.first("keys").alias("keys"))
     .write.parquet(f"{root}/nodes"))
    nodes = spark.read.parquet(f"{root}/nodes")

    listed = nodes.select(F.explode("keys").alias("key"), "node")
    lists = listed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    members = (listed.join(lists, "key")
               .select("key", F.explode(block_pairs(F.col("node"), F.ceil(F.col("n") / BLOCK_ROWS))).alias("pair"), "node")
               .join(nodes.select("node", "sketch"), "node").select("key", "pair", "node", "sketch"))
    loose = connected_components(_forests(members, _similar_sketches(min_percent / 100 - SLACK)))

    loose.join(nodes.select("node", "n_shingles"), "node").write.parquet(f"{root}/clusters")
    clustered = spark.read.parquet(f"{root}/clusters")
    blocks = clustered.groupBy("component").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_ROWS)).alias("blocks"))
    texts = (clustered.select("node", "component").distinct().join(blocks, "component")
             .join(likely_in(docs, clustered).withColumnRenamed("doc_id", "node"), "node")
             .select(F.col("component").alias("key"), F.explode(block_pairs(F.col("node"), F.col("blocks"))).alias("pair"), "node", "text"))
    found = connected_components(_forests(texts, _linked_sets(min_percent)))

    home = nodes.select(*prints, "node").join(found, "node", "left").select(*prints, F.coalesce("component", "node").alias("component_id"))
    return (sketched.select("doc_id", *prints).join(home, prints, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
