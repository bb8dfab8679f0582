"""The learned tagger: quality on sentences it never saw, offsets, and sentences without names."""
import os

import numpy as np
import pytest

from quire.operators import tagger
from quire.sources.tables import read_table


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    rows = read_table(spark, os.path.join(data_dir, "sf0.01"), "first_sentences")
    train = rows.where("names IS NOT NULL AND sentence_id % 5 != 0")
    return rows, train, tagger.train_tagger(train)


def test_held_out_quality(fitted):
    rows, train, model = fitted
    held_out = rows.where("names IS NOT NULL AND sentence_id % 5 = 0")
    quality = tagger.tagging_quality(tagger.tag_names(held_out, model), held_out, train).first()
    assert quality.n_listed > 50
    assert quality.precision >= 0.85 and quality.recall >= 0.85 and quality.unseen_recall >= 0.8


def test_offsets_and_odd_sentences(spark, fitted):
    # Made-up names, after a symbol beyond the Basic Multilingual Plane.
    sentences = ["\U0001F4C4 Signed by Ulvanto Greshby, clerk of Marnewick County.", None, "", "   ", "...", "the of and"]
    found = tagger.tag_names(spark.createDataFrame(list(enumerate(sentences)), "sentence_id long, sentence string"), fitted[2]).collect()
    assert {(r.text, r.ner) for r in found} == {("Ulvanto Greshby", "PERSON"), ("Marnewick County", "LOCATION")}
    assert all(sentences[r.sentence_id][r.begin:r.end] == r.text for r in found)


def test_entities_of_texts(spark, fitted):
    text = "Signed by Ulvanto Greshby, clerk of Marnewick County on 2026-03-04. Signed by Nobody Else."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "A\fB")], "doc_id long, text string")
    found = tagger.first_sentence_entities(docs, fitted[2]).collect()
    assert [(r.pos, r.text, r.ner) for r in sorted(found)] == [(0, "Ulvanto Greshby", "PERSON"), (1, "Marnewick County", "LOCATION"), (2, "2026-03-04", "DATE")]


def test_likeliest_sequence_equals_trying_all():
    from itertools import product
    tags, rng = ["B-X", "B-Y", "I-X", "I-Y", "O"], np.random.default_rng(1)
    valid = lambda path: all(tags[b][0] != "I" or a is not None and tags[a] != "O" and tags[a][2:] == tags[b][2:] for a, b in zip((None, *path), path))
    for _ in range(20):
        chances = rng.dirichlet(np.ones(5), 4)
        best = max(filter(valid, product(range(5), repeat=4)), key=lambda path: np.prod(chances[range(4), path]))
        assert tagger.likeliest_tags(chances, tags) == list(best)


def test_regression_learns_from_stored_vectors(spark, monkeypatch):
    given, fit = [], tagger.LogisticRegression.fit
    monkeypatch.setattr(tagger.LogisticRegression, "fit", lambda self, rows: given.append(rows) or fit(self, rows))
    # Made-up sentence with one reviewed name.
    reviewed = spark.createDataFrame([(1, "Signed by Ulvanto Greshby.", [(10, 25, "PERSON")])], "sentence_id long, sentence string, names array<struct<begin:int,end:int,ner:string>>")
    assert tagger.train_tagger(reviewed)[1] == ["B-PERSON", "I-PERSON", "O"]
    assert "features" not in given[0].columns and "InMemoryTableScan" not in given[0]._jdf.queryExecution().executedPlan().toString()
