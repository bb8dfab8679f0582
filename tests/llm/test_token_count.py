"""Token counts against the tokenizer library itself."""
import os
import random

import pyarrow as pa
import pytest

from quire.llm.token_count import TokenCounter, count_tokens, run_machine

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR has no byte_bpe_50k.json")
PARTS = ["'s", "'re", "'r", "'l", "'ll", "'v", "'ve", "'", "''", " ", "  ", "\n", "\r\n", "\t ", " ", " ", "a", "the", "Stm", "é", "ß", "12", "½", "٣",
         "...", "$", "_", "日本", "😀", "é", "<|endoftext|>", "<|endoftext", "ellr", "don't", "x" * 70, "\x00", "\x0b", "\u0085"]


@pytest.fixture(scope="module")
def both():
    from tokenizers import Tokenizer
    return TokenCounter(open(PATH, encoding="utf-8").read()), Tokenizer.from_file(PATH)


def test_random_mixtures_equal_the_library(both):
    counter, library = both
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(0, 30))) for _ in range(6000)] + ["", None, " ".join(["word's"] * 400_000)]
    got = counter.count(pa.array(texts, pa.string()))
    for text, n in zip(texts, got):
        assert n == len(library.encode(text or "", add_special_tokens=False)), text


def test_every_character_class(both):
    counter, library = both
    texts = ["".join(f"a{chr(c)}b {chr(c)}" for c in range(i, i + 256) if not 0xD800 <= c < 0xE000) for i in range(0, 0x30000, 256)]
    assert counter.count(pa.array(texts)).tolist() == [len(library.encode(t, add_special_tokens=False)) for t in texts]


def test_chunk_size_does_not_matter():
    import numpy as np
    symbols = np.random.default_rng(3).integers(0, 11, 5000)
    whole = run_machine(symbols, 5000)
    assert all((run_machine(symbols, n) == whole).all() for n in (1, 7, 256))


def test_rows(spark):
    rows = [(1, None, 0), (1, "a b", 0), (1, "a b", 0), (None, "é " * 600, 0)]
    out = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), PATH).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.over_limit) for r in out) == [(0, 1800, True), (1, 0, False), (1, 3, False), (1, 3, False)]
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
