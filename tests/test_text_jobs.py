import collections
import os
import re

from quire.operators import text
from quire.sources.tables import read_table


def test_duplicate_texts_matches_brute_force(spark, data_dir):
    docs = read_table(spark, os.path.join(data_dir, "odd"), "doc_texts")
    groups = collections.defaultdict(list)
    for r in docs.collect():
        if r.text is not None:
            sig = re.sub(r"\s+", " ", r.text.lower()).strip()
            if sig:
                groups[sig].append(r.doc_id)
    want = sorted(sorted(v) for v in groups.values() if len(v) >= 2)
    got = sorted(r.doc_ids for r in text.duplicate_texts(docs).collect())
    assert got == want


def test_lemmas_known_answer(spark):
    docs = spark.createDataFrame([(1, "forms boxes geese zzzs")], "doc_id long, text string")
    lex = spark.createDataFrame([("form",), ("box",), ("goose",)], "lemma string")
    exc = spark.createDataFrame([("geese", "goose")], "form string, lemma string")
    got = [r.lemma for r in text.lemmatize(docs, lex, exc).orderBy("pos").collect()]
    assert got == ["form", "box", "goose", "zzzs"]


def test_preprocess_stems_before_stop_words(spark):
    docs = spark.createDataFrame([(1, "this was the form")], "doc_id long, text string")
    stops = spark.createDataFrame([("this",), ("was",), ("the",)], "word string")
    got = [r.token for r in text.preprocess(docs, stops, stemmer="porter").orderBy("pos").collect()]
    assert got == ["thi", "wa", "form"]


def test_concat_text_skips_null_and_empty(spark):
    docs = spark.createDataFrame([(1, "s", "ab"), (2, "s", None), (3, "s", ""), (4, "s", "cd"), (5, "t", None)],
                                 "doc_id long, source string, text string")
    got = {r.source: (r.n_docs, r.text) for r in text.concat_text(docs).collect()}
    assert got == {"s": (2, "abcd"), "t": (0, "")}


def test_stemming_keeps_tokens_in_arrow_arrays():
    import pyarrow as pa

    from quire.operators.text import stem_array_udf
    tokens = pa.array([["running", "forms", "running"], None, [], ["forms"]])
    stems = stem_array_udf("porter").func(tokens)
    assert isinstance(stems, pa.ListArray) and stems.to_pylist() == [["run", "form", "run"], None, [], ["form"]]
