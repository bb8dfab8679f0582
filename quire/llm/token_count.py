"""Exact token counts of byte-level BPE tokenizers, by two deterministic transducers.

The first splits text into pieces, as the tokenizer's pattern does.  It has
eleven states and reads one character at a time, so a chunk of text acts on it
as a map from state to state.  Chunks are read side by side from every state,
their maps are composed by a parallel prefix scan, and only then is each chunk
read once more from the state it really starts in.

The second emits the number of tokens of a piece.  Its paths are compiled as
pieces are first met, from the tokenizer's own merges, and kept as sorted
arrays of piece hashes and counts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm import kernels as K
from quire.operators.parallel import spread
from quire.session import ship_package

LIMIT = 512
CHUNK = 256
#: Compiled paths a worker keeps (24 bytes each); beyond this it starts afresh, at the cost of time only.
KEPT_PATHS = 4_000_000

# Symbols: end of text, letters that end a contraction at once (s t m d), that need an e (r v), l, e,
# other letters, numbers, the space, other white space, the apostrophe, other marks.
END, ONE, NEEDS_E, ELL, E, LETTER, NUMBER, BLANK, WHITE, QUOTE, MARK = range(11)
# States: a piece may start; within letters, numbers, marks; after one blank or a blank that ends a longer
# run; the same for other white space; after a piece's first apostrophe; after 'r or 'v; after 'l.
START, LETTERS, NUMBERS, MARKS, BLANK1, BLANK2, WHITE1, WHITE2, QUOTED, WANTS_E, WANTS_L = range(11)
# Outputs: a piece starts at this character, or at the one before.
HERE, BEFORE = 1, 2


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """Next state and output for each state and symbol, in rows of states."""
    letters = {ONE, NEEDS_E, ELL, E, LETTER}

    def fresh(symbol: int) -> tuple[int, int]:
        """A new piece starts with this character."""
        if symbol == END:
            return START, 0
        state = LETTERS if symbol in letters else {NUMBER: NUMBERS, BLANK: BLANK1, WHITE: WHITE1, QUOTE: QUOTED, MARK: MARKS}[symbol]
        return state, HERE

    def joined(symbol: int) -> tuple[int, int]:
        """The blank before belongs to this character's piece."""
        return LETTERS if symbol in letters else NUMBERS if symbol == NUMBER else MARKS, 0

    def step(state: int, symbol: int) -> tuple[int, int]:
        if symbol == END and state not in (WANTS_E, WANTS_L):
            return START, 0
        white = symbol in (BLANK, WHITE)
        if state == LETTERS and symbol in letters or state == NUMBERS and symbol == NUMBER or state in (MARKS, QUOTED) and symbol in (MARK, QUOTE):
            return (MARKS if state == QUOTED else state), 0
        if state in (BLANK1, BLANK2, WHITE1, WHITE2):
            if white:
                return BLANK2 if symbol == BLANK else WHITE2, 0
            following, out = joined(symbol) if state in (BLANK1, BLANK2) else fresh(symbol)
            return following, out | (BEFORE if state in (BLANK2, WHITE2) else 0)
        if state == QUOTED and symbol in (ONE, NEEDS_E, ELL):
            return {ONE: START, NEEDS_E: WANTS_E, ELL: WANTS_L}[symbol], 0
        if state in (WANTS_E, WANTS_L):
            if symbol == (E if state == WANTS_E else ELL):
                return START, 0
            following, out = step(LETTERS, symbol)
            return following, out | BEFORE
        return fresh(symbol)

    table = np.array([[step(state, symbol) for symbol in range(11)] for state in range(11)])
    return table[:, :, 0].astype(np.int16).ravel(), table[:, :, 1].astype(np.uint8).ravel()


NEXT, OUTPUT = _transitions()


def run_machine(symbols: np.ndarray, chunk: int = CHUNK) -> np.ndarray:
    """Output of the splitting machine for each symbol of one long string."""
    n = -(-len(symbols) // chunk)
    padded = np.zeros(n * chunk, np.int16)                   # END fills up the last chunk
    padded[:len(symbols)] = symbols
    grid = np.ascontiguousarray(padded.reshape(n, chunk).T)  # a column is a chunk
    maps = np.repeat(np.arange(11, dtype=np.int16)[:, None], n, axis=1)
    for row in grid:
        maps = NEXT[maps * 11 + row]
    # Inclusive scan: afterwards maps[s, i] is the state after chunks 0..i when started in s.
    step = 1
    while step < n:
        maps[:, step:] = maps[:, step:][maps[:, :-step], np.arange(n - step)]
        step *= 2
    state = np.concatenate(([START], maps[START, :-1])).astype(np.int16)
    out = np.empty((chunk, n), np.uint8)
    for i, row in enumerate(grid):
        at = state * 11 + row
        out[i] = OUTPUT[at]
        state = NEXT[at]
    return out.T.reshape(-1)[:len(symbols)]


class TokenCounter:
    """Counts tokens for one byte-level BPE tokenizer given as its JSON text."""

    def __init__(self, spec: str) -> None:
        from tokenizers import Regex, Tokenizer, pre_tokenizers

        parsed = json.loads(spec)
        splitter = parsed.get("pre_tokenizer") or {}
        if parsed["model"]["type"] != "BPE" or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or parsed.get("normalizer"):
            raise ValueError("only byte-level BPE tokenizers without a normaliser or added first blank are supported")
        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.special = sorted((t["content"] for t in parsed.get("added_tokens", [])), key=len, reverse=True)
        self._newline = self._tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self._keys, self._counts = np.zeros(0, np.uint64), np.zeros(0, np.int32)

        every = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
        text = "".join(map(chr, every))
        every = np.array(every)
        self._symbol = np.full(0x110000, MARK, np.uint8)
        for pattern, symbol in ((r"\s+", WHITE), (r"\p{N}+", NUMBER), (r"\p{L}+", LETTER)):
            for _, (a, b) in pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(text):
                self._symbol[every[a:b]] = symbol
        for characters, symbol in (("stmd", ONE), ("rv", NEEDS_E), ("l", ELL), ("e", E), (" ", BLANK), ("'", QUOTE)):
            self._symbol[[ord(c) for c in characters]] = symbol

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; a null text has none."""
        total = np.zeros(len(texts), np.int64)
        if self.special:
            pattern = "|".join(map(re.escape, self.special))
            held = pc.fill_null(pc.match_substring_regex(texts, pattern), False)
            rows = np.flatnonzero(held.to_numpy(zero_copy_only=False))
            if len(rows):
                parts = [re.split(pattern, texts[int(i)].as_py()) for i in rows]
                owner = np.repeat(rows, [len(p) for p in parts])
                total += np.bincount(owner, self._count(pa.array([x for p in parts for x in p], pa.string())), len(texts)).astype(np.int64)
                total[rows] += [len(p) - 1 for p in parts]
                texts = pc.if_else(held, "", texts)
        return total + self._count(texts)

    def _count(self, texts: pa.Array) -> np.ndarray:
        total = np.zeros(len(texts), np.int64)
        for first, data, rows in K.text_slices(texts):
            at = np.flatnonzero(data & 0xC0 != 0x80)         # first byte of each character
            points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
            ends = np.searchsorted(at, rows[1:])
            stops = ends + np.arange(len(ends))
            symbols = np.insert(self._symbol[points], ends, END)
            out = run_machine(symbols)
            starts = out & HERE > 0
            starts[:-1] |= out[1:] & BEFORE > 0
            text = np.ones(len(symbols), bool)
            text[stops] = False
            begin = at[starts[text]]
            if len(begin):
                piece_rows = np.searchsorted(begin, rows)
                counts = self._piece_counts(data, begin, np.append(begin[1:], len(data)))
                total[first:first + len(rows) - 1] = K.per_row(counts, piece_rows)
        return total

    def _piece_counts(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        keys, first, inverse = np.unique(K.span_hashes(data, begin, end), return_index=True, return_inverse=True)
        at = np.searchsorted(self._keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self._keys)
        known[inside] = self._keys[at[inside]] == keys[inside]
        counts = np.zeros(len(keys), np.int32)
        counts[known] = self._counts[at[known]]
        if not known.all():
            new = np.flatnonzero(~known)
            raw = data.tobytes()
            counts[new] = self._compile([raw[begin[i]:end[i]].decode() for i in first[new]])
            if len(self._keys) > KEPT_PATHS:
                self._keys, self._counts, at = self._keys[:0], self._counts[:0], np.zeros_like(at)
            self._keys = np.insert(self._keys, at[new], keys[new])
            self._counts = np.insert(self._counts, at[new], counts[new])
        return counts[inverse]

    def _compile(self, pieces: list[str]) -> np.ndarray:
        """Tokens that the merges leave of each piece. Pieces go in one call, a line each."""
        out = np.zeros(len(pieces), np.int32)
        white = np.array([p.isspace() or "\n" in p for p in pieces])
        for i in np.flatnonzero(white):
            out[i] = len(self._tokenizer.encode(pieces[i], add_special_tokens=False))
        lines = np.flatnonzero(~white)
        if len(lines):
            text = "\n".join(pieces[i] for i in lines) + "\n"
            ids = np.array(self._tokenizer.encode(text, add_special_tokens=False).ids)
            breaks = np.flatnonzero(ids == self._newline)
            out[lines] = np.diff(np.concatenate(([-1], breaks))) - 1
        return out


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = LIMIT) -> DataFrame:
    """Tokens of every text under the byte-level BPE tokenizer of a ``tokenizers`` JSON file.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than
    ``limit`` tokens), one row per input row, equal to what the library gives
    without added special tokens, truncation or padding.  Special strings
    inside a text are single tokens, as the library reads them.

    A null text counts as empty, with no tokens.  Repeated rows are counted
    each on their own, an empty table gives an empty result, and other columns
    are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(spec.value)
        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.record_batch([batch.column(0), size, pa.array(counter.count(batch.column(1)))], ["doc_id", "n_bytes", "n_tokens"])

    return (spread(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
