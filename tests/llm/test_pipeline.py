"""The corpus pipeline on a small made-up corpus with a known fate for each document."""
import random

import corpus_pipeline as P


def test_decisions_take_effect(spark, tmp_path):
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    item = prose(40)
    clean = {i: prose(rng.randrange(30, 200)) for i in range(100)}
    # Made up: null, no letters, an exact copy, a near copy, one with a benchmark leak (similarity 0.82), a credential and a leak of its own.
    odd = {200: None, 201: "12 34 !", 202: clean[5], 203: " ".join(clean[6].split()[:-1]) + " end", 204: clean[7] + " " + item, 205: prose(50) + " password = hunter2hunter2 "}
    odd[206] = prose(50) + " " + item
    rows = [(i, t, "en" if i % 9 else None, f"s{i % 3}" if i % 10 else None, len(t or ""), 1) for i, t in {**clean, **odd}.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), set(clean) | set(odd)
    columns = docs.columns
    for (name, stage), gone in zip(P.STAGES, [{200, 201}, {202, 203, 204}, {206}, set(), None]):
        result = stage(spark, docs, str(tmp_path))
        result.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        if gone is not None:
            left -= gone
            assert docs.columns == columns and {r.doc_id for r in docs.select("doc_id").collect()} == left, name
    out = {r.doc_id: r for r in docs.collect()}
    assert set(out) <= left and all(0 < r.mix_taken <= 2 * r.mix_size for r in out.values())
    assert "hunter2" not in "".join(r.text for r in out.values())
    assert {r.doc_id for r in P.run(spark, str(tmp_path)).collect()} == set(out)


def test_copies_from_80_percent_on_are_dropped(spark, tmp_path):
    words = [f"w{i}" for i in range(104)]                    # 100 shingles of five words
    changed = lambda n: " ".join(words[:-n] + [f"x{n}y{i}" for i in range(n)])
    rows = [(1, " ".join(words)), (2, changed(10)), (3, changed(13))]   # similarities to the first: 0.818 and 0.770
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in P.keep_one_of_each_group(spark, docs, str(tmp_path)).collect()} == {1, 3}


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert P.run(spark, str(tmp_path)).count() == 0
