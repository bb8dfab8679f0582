"""Text quality by a vote of the most similar labelled texts.

A text becomes counts of hashed terms: letter groups (what it says) and pairs
of neighbouring word forms (how it is written: case, marks, repeats).  The
main directions of these counts over the whole corpus, its latent semantic
space, turn each text into a short vector.  Labelled texts' vectors are sent
to all tasks, which compare every text with each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm import kernels as K
from quire.llm import matrix_sums
from quire.llm.eigenvectors import eigenvectors
from quire.operators.parallel import spread
from quire.session import ship_package

#: Hashed terms of each kind; the two kinds make up a text's counts.
TERMS = 256
#: Weight of letter groups beside word forms.
LETTERS_WEIGHT = 0.5
DIRECTIONS = 64
#: Most labelled texts that are sent to the tasks (64 numbers each, 2 MB in all).
MAX_LABELLED = 8192
NEIGHBOURS = 15
#: Votes count by this power of the similarity, so that close neighbours outweigh loose ones.
SHARPNESS = 16
#: Texts compared at a time.
BLOCK = 1024

_KIND = np.zeros(256, np.uint64)
_KIND[ord("A"):ord("Z") + 1], _KIND[ord("a"):ord("z") + 1], _KIND[ord("0"):ord("9") + 1], _KIND[128:] = 1, 2, 3, 4
_KIND[[ord(c) for c in ".,;:!?"]] = 5


def _bucket(keys: np.ndarray) -> np.ndarray:
    return (K.mix(keys) >> np.uint64(32)).astype(np.int64) % TERMS


def _counted(row: np.ndarray, term: np.ndarray, size: int) -> np.ndarray:
    """One row of term counts a text, damped and of length 1 (0 without terms)."""
    counts = np.log1p(np.bincount(row * TERMS + term, minlength=size * TERMS).reshape(size, TERMS)).astype(np.float32)
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def _letter_groups(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    row = K.row_of(rows)
    whole = row[:-2] == row[2:]
    wide = data.astype(np.uint64)
    groups = wide[:-2] | wide[1:-1] << np.uint64(8) | wide[2:] << np.uint64(16)
    return _counted(row[:-2][whole], _bucket(groups[whole]), len(rows) - 1)


def _word_forms(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    starts, ends, words = K.words(data, rows)
    row = K.row_of(words)
    hashes = K.span_hashes(data, starts, ends)
    form = np.zeros(len(starts) + 1, np.uint64)
    for at in (starts, np.minimum(starts + 1, ends - 1), ends - 1):
        form[:-1] = form[:-1] * np.uint64(8) + _KIND[data[at]]
    form[:-1] = form[:-1] * np.uint64(2) + K.repeats(hashes, row)[1] + np.uint64(1)
    follows = np.append(row[1:] == row[:-1], False) if len(row) else np.zeros(0, bool)
    same_again = follows & np.append(hashes[1:] == hashes[:-1], False) if len(row) else follows
    pairs = (form[:-1] << np.uint64(32)) + np.where(follows, form[1:] * np.uint64(2) + same_again, np.uint64(0))
    return _counted(row, _bucket(pairs), len(rows) - 1)


def term_vectors(texts: pa.Array) -> Iterator[np.ndarray]:
    """Blocks of rows with the weights of each text's terms; a null or empty text has none."""
    for _, data, rows in K.text_slices(texts):
        if len(data) < 3:
            data, rows = np.append(data, np.zeros(3, np.uint8)), rows
        both = np.hstack([LETTERS_WEIGHT * _letter_groups(data[:max(rows[-1], 2)], rows), _word_forms(data[:rows[-1]], rows)])
        yield both / np.maximum(np.linalg.norm(both, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class Voters:
    """Directions of the latent space, and the labelled texts in it; ``usual`` is their mean label."""

    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    usual: float

    def place(self, terms: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space; texts without terms stay 0."""
        found = terms @ self.directions
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def vote(self, terms: np.ndarray) -> np.ndarray:
        """The label to expect of each text, from 0 to 1."""
        scores = np.full(len(terms), self.usual)
        near = min(NEIGHBOURS, len(self.labels))
        for first in range(0, len(terms) if near else 0, BLOCK):
            cosines = self.place(terms[first:first + BLOCK]) @ self.vectors.T
            nearest = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
            weights = np.clip(np.take_along_axis(cosines, nearest, axis=1), 0, 1).astype(np.float64) ** SHARPNESS
            # A trace of the mean label decides where no neighbour is at all similar.
            scores[first:first + BLOCK] = ((weights * self.labels[nearest]).sum(axis=1) + 1e-12 * self.usual) / (weights.sum(axis=1) + 1e-12)
        return np.clip(scores, 0, 1)


def _directions(docs: DataFrame) -> np.ndarray:
    """The directions along which the term weights of all texts vary most."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2 * TERMS, 2 * TERMS))
        for batch in batches:
            for terms in term_vectors(batch.column(0)):
                total += terms.T @ terms
        yield matrix_sums.as_lines(0, total)

    total = matrix_sums.summed(spread(docs.select("text")).mapInArrow(products, matrix_sums.SCHEMA))
    return eigenvectors(total.get(0, np.zeros((2 * TERMS, 2 * TERMS))))[1][:, :DIRECTIONS].astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Voters:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, label from 0 to 1).

    All texts shape the latent space.  At most ``max_labelled`` labelled ones
    vote, drawn by a hash of their ids; null labels and ids don't count.
    """
    spark = docs.sparkSession
    ship_package(spark)
    space = Voters(_directions(docs), np.zeros((0, DIRECTIONS), np.float32), np.zeros(0), 0.5)
    drawn = labels.select("doc_id", F.col("label").cast("double")).filter("doc_id IS NOT NULL AND label IS NOT NULL")
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_labelled)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [space.place(terms) for terms in term_vectors(batch.column(1))]
            if rows:
                yield pa.record_batch([batch.column(0), pa.array(list(np.concatenate(rows)), pa.list_(pa.float32()))], ["label", "vector"])

    # The second limit holds if ids repeat among the documents.
    found = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("label", "text")
             .mapInArrow(place, "label double, vector array<float>").orderBy(F.xxhash64("vector"), "label").limit(max_labelled).toArrow())
    voters, given = found.column("vector").combine_chunks(), found.column("label").to_numpy()
    return Voters(space.directions, voters.flatten().to_numpy().reshape(-1, DIRECTIONS), given, float(given.mean()) if len(given) else 0.5)


def score(docs: DataFrame, voters: Voters, columns: list[str]) -> DataFrame:
    """The expected label of every text: ``columns`` of each row, then score (0 to 1).

    Only the text is looked at, and all of it.  Null and empty texts, and all
    texts if nothing was labelled, get the labelled texts' mean label (0.5
    without any).  Equal texts get equal scores; an empty table gives an empty
    result.  Of a column that is itself called score, leave it out of ``columns``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(voters)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last = batch.num_columns - 1
            scores = [shared.value.vote(terms) for terms in term_vectors(batch.column(last))]
            kept = batch.select(list(range(last)))
            yield pa.record_batch([*kept.columns, pa.array(np.concatenate([np.zeros(0), *scores]))], [*kept.schema.names, "score"])

    rows = spread(docs.select(*columns, F.col("text").alias("text_to_judge")))
    return rows.mapInArrow(judge, rows.drop("text_to_judge").schema.add("score", "double"))
