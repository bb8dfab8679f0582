"""Surprise of a text's wording, from counts of all words and word pairs of the corpus.

These counts grow with the corpus, so they are never gathered in one place.
Documents are packed into blocks of bounded size.  Each block sends its distinct
words and pairs to ranges of their hashes; a range adds up what all blocks sent
and answers each block with the totals.  The larger the blocks, the fewer words
and pairs are sent more than once, so a block has several parts, and only one
of them is worked on at a time.  A word's probability after the one
before it then mixes the pair's share with the word's own (Dirichlet smoothing).
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm import kernels as K
from quire.llm.ngram_model import summed

#: Text bytes of a part, about; the hashes of its words and pairs take some twenty times as much memory.
PART_BYTES = 8 << 20
#: Parts of a block; its distinct words and pairs take some twice as much memory as its text.
BLOCK_PARTS = 4
#: Text bytes for each range: so few that the last 32 bits of a hash tell a range's words and pairs apart, all but one in 2,000.
RANGE_BYTES = 16 << 20
#: How many sightings of a word outweigh what is known of its followers in general.
PRIOR = 100.0
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def range_count(docs: DataFrame) -> int:
    """How many ranges suit the size of all texts."""
    return (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES + 1


def in_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` (with text and lang) as one row (block, docs) per block; each of its parts is a compressed Arrow stream that :func:`unpacked` reads."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held, size = [], [], 0
        for batch in batches:
            for first, data, rows in K.text_slices(batch["text"]):
                held.append(batch.slice(first, len(rows) - 1))
                size += len(data)
                if size >= PART_BYTES:
                    parts.append(packed(held))
                    held, size = [], 0
                if len(parts) == BLOCK_PARTS:
                    yield named(parts)
                    parts = []
        if held:
            parts.append(packed(held))
        if parts:
            yield named(parts)

    def packed(held: list[pa.RecordBatch]) -> bytes:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))) as out:
            out.write_table(pa.Table.from_batches(held).combine_chunks())
        return sink.getvalue().to_pybytes()

    def named(parts: list[bytes]) -> pa.RecordBatch:
        # Named by its content, so that a repeated task gives the same block.
        name = blake2b(digest_size=8)
        for part in parts:
            name.update(part)
        return pa.record_batch({"block": pa.array([int.from_bytes(name.digest(), "little", signed=True)]),
                                "docs": pa.array([parts], pa.list_(pa.binary()))})

    return docs.mapInArrow(pack, "block long, docs array<binary>").repartition("block")


def unpacked(docs: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(docs.as_buffer()).read_all()


def _keys(docs: pa.Table, ranges: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of words of each row, and keys: of each word, of each pair that ends there, and of each row's language.

    A key's upper half is its range.  A row's first word follows its language's start mark.
    """
    langs = docs["lang"].to_pylist()
    seeds = {lang: int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(langs)}
    language = np.array([seeds[lang] for lang in langs], np.uint64)
    sizes, words, pairs = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for first, data, rows in K.text_slices(docs["text"]):
        starts, ends, word_rows = K.words(data, rows)
        mark = language[first:first + len(rows) - 1][K.row_of(word_rows)]
        word = K.mix(K.span_hashes(data, starts, ends) ^ mark)
        before = np.concatenate((word[:1], word[:-1]))
        head = word_rows[:-1][np.diff(word_rows) > 0]
        before[head] = mark[head]
        words.append(word)
        pairs.append(K.mix(K.mix(before) + word))
        sizes.append(np.diff(word_rows))
    return np.concatenate(sizes), *((x >> _HALF) * np.uint64(ranges) >> _HALF << _HALF | x & _LOW
                                    for x in (np.concatenate(words), np.concatenate(pairs), language))


def _weighed(sizes: np.ndarray, words: np.ndarray, pairs: np.ndarray, language: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of a block and how often each counts: words, pairs, then each row's start mark and its language's words."""
    return (np.concatenate((words, pairs, language, language ^ np.uint64(1))),
            np.concatenate((np.ones(2 * len(words), np.int64), sizes > 0, sizes)))


def _distinct(parts: pa.ListScalar, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """A block's distinct keys, in order, and how often each counts."""
    keys, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for part in parts:
        more = summed(*_weighed(*_keys(unpacked(part), ranges)))
        keys, n = summed(*map(np.concatenate, zip((keys, n), more)))
    return keys, n


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, first all lowest bytes, then the next ones: mostly zeros, which compress well."""
    return pa.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T), codec="zstd", asbytes=True)


def _numbers(packed: pa.Scalar, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed.as_buffer(), 4 * size, codec="zstd"), np.uint8).reshape(4, size)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def corpus_counts(blocks: DataFrame, ranges: int) -> DataFrame:
    """For each block and range (block, range, size, n), how often the corpus holds each of the block's distinct keys, in order."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, docs in zip(batch["block"], batch["docs"]):
                keys, n = _distinct(docs, ranges)
                at = np.flatnonzero(np.diff((keys >> _HALF).astype(np.int64), prepend=-1))
                for i, j in zip(at, [*at[1:], len(keys)]):
                    yield pa.record_batch({"range": pa.array([int(keys[i] >> _HALF)], pa.int32()), "block": pa.array([block.as_py()], pa.int64()),
                                           "size": pa.array([j - i], pa.int32()),
                                           "steps": pa.array([_packed(np.diff(keys[i:j] & _LOW, prepend=np.uint64(0)))], pa.binary()),
                                           "n": pa.array([_packed(n[i:j])], pa.binary())})

    def answer(pieces: pa.Table) -> pa.Table:
        sizes = pieces["size"].to_pylist()
        keys = np.concatenate([np.cumsum(_numbers(x, size), dtype=np.uint64) for x, size in zip(pieces["steps"], sizes)])
        n = np.concatenate([_numbers(x, size) for x, size in zip(pieces["n"], sizes)])
        _, which = np.unique(keys, return_inverse=True)
        total = np.minimum(np.bincount(which, n), _LOW)[which]
        return pa.table({"block": pieces["block"], "range": pieces["range"], "size": pieces["size"],
                         "n": pa.array([_packed(part) for part in np.split(total, np.cumsum(sizes)[:-1])], pa.binary())})

    return (blocks.mapInArrow(ask, "range int, block long, size int, steps binary, n binary")
            .groupBy("range").applyInArrow(answer, "block long, range int, size int, n binary"))


def known_counts(parts: pa.ListScalar, answers: pa.Table, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """A block's distinct keys, in order, and how often the corpus holds each; ``answers`` are its rows of :func:`corpus_counts`."""
    answers = answers.sort_by("range")
    counts = [_numbers(x, size) for x, size in zip(answers["n"], answers["size"].to_pylist())]
    return _distinct(parts, ranges)[0], np.concatenate(counts)


def word_surprise(docs: pa.Table, known: tuple[np.ndarray, np.ndarray], ranges: int) -> np.ndarray:
    """Mean negative log-probability of each row's words, each given the one before; 0 without words.

    ``known`` comes from :func:`known_counts` of the block that ``docs`` are a
    part of.  The occurrence that is judged doesn't count as evidence for itself.
    """
    sizes, words, pairs, language = _keys(docs, ranges)
    keys, which = np.unique(_weighed(sizes, words, pairs, language)[0], return_inverse=True)
    counts = known[1][np.searchsorted(known[0], keys)].astype(np.float64)
    word, pair, starts, total = np.split(counts[which], np.cumsum([len(words), len(pairs), len(language)]))
    row = np.repeat(np.arange(len(sizes)), sizes)
    before = np.concatenate((word[:1], word[:-1]))
    head = (np.cumsum(sizes) - sizes)[sizes > 0]
    before[head] = starts[sizes > 0]
    alone = np.maximum(word - 1, 0.5) / total[row]
    surprise = -np.log((pair - 1 + PRIOR * alone) / (before - 1 + PRIOR))
    return np.bincount(row, surprise, len(sizes)) / np.maximum(sizes, 1)
