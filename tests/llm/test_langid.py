"""Language identification: held-out accuracy on the shared tables, and odd rows."""
import numpy as np
from pyspark.sql import functions as F

from quire.llm import jobs, langid


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    truth = jobs.read(spark, root, "documents").select("doc_id", "lang")
    rows = jobs.identify_languages(spark, root).join(truth, "doc_id").filter("held_out").collect()
    assert len(rows) > 150
    assert np.mean([r.lang == r.lang_pred for r in rows]) >= 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    # Made-up training lines in two languages.
    train = spark.createDataFrame([("the cat and the dog with the hat", "en"), ("der Hund und die Katze mit dem Hut", "de"), ("no label", None), (None, "en")], "text string, lang string")
    model = langid.fit(train)
    texts = [None, "", "123 — €", "the hat", "THE HAT", "die Katze", "ß", "x", "the dog " * 100_000]
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    out = {r.doc_id: (r.lang_pred, r.score) for r in langid.predict(docs, model, ["doc_id"]).collect()}
    assert [out[i] for i in range(3)] == [("und", 0.0)] * 3
    assert [out[i][0] for i in (3, 4, 5, 8)] == ["en", "en", "de", "en"]
    assert out[6][0] != "und" and out[7][0] != "und"
    empty = langid.fit(train.filter("false"))
    assert {r.lang_pred for r in langid.predict(docs, empty, ["doc_id"]).collect()} == {"und"}
    assert langid.predict(docs.filter("false"), model, ["doc_id"]).count() == 0


def test_filter_returns_every_language_of_an_ngram():
    rng = np.random.default_rng(2)
    names = np.array([f"l{i:02}" for i in range(70)], object)     # more than one word of bits
    languages, keys = np.repeat(names, 500), rng.integers(0, 1 << 24, 35_000).astype(np.uint32)
    model = langid.build_filter(languages, keys)
    masks = model.masks(keys)
    for i, name in enumerate(model.languages):
        bit = masks[:, i // 64] & np.uint64(1 << i % 64) > 0
        assert bit[languages == name].all()
        assert abs(bit[languages != name].mean() - model.chance[i]) < 0.01
