"""Quality measures against a plain per-word count, and the model against its definition."""
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm import ngram_model as M
from quire.llm import word_pairs
from quire.llm.quality import quality_rules
from quire.llm.word_pairs import PRIOR

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up texts: empty, blank, marks, repeated lines and windows, accents, odd white space, a long one.
TEXTS = [None, "", " \t\n", "one", "a b c d e f g h i j k", "x " * 40, "l m\nl m\n\n\nl m \nl m\n  \n  ",
         "été über $5 <b> # 100% | & *     x", "a b c d e Z a b c d e", "a b c d e f a b c d e f a b c d",
         "\x0bone\x0ctwo\rthree", " ".join(f"w{i % 977}" for i in range(30_000)), "日本語 テキスト " * 9]


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_a_plain_count(spark):
    rows = [(i, t, "en" if i % 3 else None, 7) for i, t in enumerate(TEXTS)] + [(None, "a b", "en", 7), (1, "", "en", 7)]
    out = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int")).collect()
    assert len(out) == len(rows)
    for r in out:
        want = plain("a b" if r.doc_id is None else TEXTS[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.doc_id
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)


def test_empty_table(spark):
    assert quality_rules(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_model_sums_to_one():
    text = np.frombuffer(b"the cat sat on the mat and the dog ate the hat. " * 3 + b"Other words, too: 12!", np.uint8)
    keys, counts = np.unique(M.ngram_keys(text, np.array([0, len(text)]), 3), return_counts=True)
    model = M.fit_kneser_ney(keys, counts, 3)
    for context in {int(k) >> 6 for k in keys} | {0, 63 << 6 | 62}:
        probs = np.exp(model.log_probs((np.uint32(context << 6) | np.arange(64, dtype=np.uint32)).astype(np.uint32)))
        assert probs.sum() == pytest.approx(1, abs=1e-6)


def test_noise_is_rejected_and_prose_kept(spark):
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("aeioulnrst"), rng.integers(2, 8))) for _ in range(300)]
    prose = [(i, " ".join(rng.choice(words, 80)), "en") for i in range(200)]
    noise = [(1000 + i, " ".join(f"{w}{m}" for w, m in zip(rng.choice(words, 80), rng.choice(["***", "$%&", "#<>"], 80))), "en") for i in range(5)]
    out = {r.doc_id: r.kept for r in quality_rules(spark.createDataFrame(prose + noise, "doc_id long, text string, lang string")).collect()}
    assert all(out[i] for i, *_ in prose) and not any(out[i] for i, *_ in noise)


def test_shuffled_and_too_plain_texts_are_rejected(spark):
    """Made-up prose in which each word has five followers, and long words of few surprises stand between."""
    rng = np.random.default_rng(5)
    make = lambda least, most: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(least, most)))
    short, long = [make(2, 7) for _ in range(90)], [make(16, 21) for _ in range(8)]
    after = rng.integers(0, 90, (90, 5))

    def prose(n):
        at, words = rng.integers(90), []
        for _ in range(n):
            at = after[at, rng.integers(5)]
            words += [short[at]] + [rng.choice(long)] * (rng.random() < 0.2)
        return words

    texts = [prose(rng.integers(60, 400)) for _ in range(400)]
    rows = [(i, " ".join(t), "en") for i, t in enumerate(texts)]
    rows += [(1000 + i, " ".join(rng.permutation(t)), "en") for i, t in enumerate(texts[:5])]
    rows += [(2000 + i, " ".join(rng.choice(long, 120)), "en") for i in range(5)]
    out = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not any(r.base_failed for r in out.values())
    assert all(out[i].kept for i in range(400))
    assert all(out[1000 + i].log_perplexity > out[1000 + i].high and not out[1000 + i].kept for i in range(5))
    assert all(out[2000 + i].log_perplexity < out[2000 + i].low and not out[2000 + i].kept for i in range(5))


def test_word_order_is_judged_by_the_corpus(spark):
    """Made-up words that all begin and end alike, so that only the order of whole words tells a shuffled text."""
    rng = np.random.default_rng(8)
    words = ["ab" + "".join(rng.choice(list("cdefghklmnoprstu"), 4)) + "ba" for _ in range(300)]
    after = rng.integers(0, 300, (300, 4))

    def prose():
        at, text = rng.integers(300), []
        for _ in range(rng.integers(60, 300)):
            at = after[at, rng.integers(4)]
            text.append(words[at])
        return text

    texts = [prose() for _ in range(400)]
    rows = [(i, " ".join(t), "en") for i, t in enumerate(texts)] + [(1000 + i, " ".join(rng.permutation(t)), "en") for i, t in enumerate(texts[:5])]
    out = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(out[i].kept for i in range(400))
    assert all(out[1000 + i].log_perplexity <= out[1000 + i].high and not out[1000 + i].kept for i in range(5))


def test_a_language_of_marked_up_texts_has_a_model(spark):
    """Made-up marked-up texts, and letters drawn at random among them."""
    rng = np.random.default_rng(9)
    words = ["".join(rng.choice(list("aeioulnrst"), rng.integers(2, 8))) for _ in range(200)]
    rows = [(i, " ".join(f"<b>{w}</b>" for w in rng.choice(words, 80)), "xx") for i in range(200)]
    rows += [(1000 + i, " ".join("".join(rng.choice(list("bcdfghjkmpqvwxyz"), 7)) for _ in range(80)), "xx") for i in range(3)]
    out = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(out[i].kept and out[i].log_perplexity > 0 for i in range(200))
    assert not any(out[1000 + i].kept for i in range(3))


def test_word_surprise_follows_its_definition(spark):
    """Counts gathered over several blocks give the same probabilities as one plain count."""
    texts = ["a b a c", "b a", None, "a b", "c", " "]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    out = {r.doc_id: r.word_log_perplexity for r in quality_rules(docs).collect()}
    rows = [["<"] + (t or "").split() for t in texts]
    single = Counter(w for r in rows if len(r) > 1 for w in r)
    pairs = Counter(p for r in rows for p in zip(r, r[1:]))
    total = sum(n for w, n in single.items() if w != "<")
    for i, r in enumerate(rows):
        want = [-np.log((pairs[v, w] - 1 + PRIOR * max(single[w] - 1, 0.5) / total) / (single[v] - 1 + PRIOR)) for v, w in zip(r, r[1:])]
        assert out[i] == pytest.approx(np.mean(want) if want else 0)


def test_parts_of_a_block_ask_once(spark, monkeypatch):
    """Made-up texts in several parts: the block sends each distinct word and pair once, and scores stay the same."""
    rows = [(i, f"one two three four five six seven eight nine ten word{i % 3}", "en") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1)
    sent = []
    for size in (1 << 20, 200):
        monkeypatch.setattr(word_pairs, "PART_BYTES", size)
        monkeypatch.setattr(word_pairs, "BLOCK_PARTS", 1000)
        blocks = word_pairs.in_blocks(docs)
        assert [r[0] > 1 for r in blocks.select(F.size("docs")).collect()] == [size == 200]
        sent.append(word_pairs.corpus_counts(blocks, 1).agg(F.sum("size")).first()[0])
    # 13 words, 13 pairs (1 at the start, 9 inside, 3 at the end), a start mark and the number of words.
    assert sent == [28, 28]
