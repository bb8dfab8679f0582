import os

from quire.operators import entities
from quire.sources.tables import read_table


def _scan(text, phrases):
    """Leftmost-longest, non-overlapping phrase matches at letter/digit boundaries."""
    def boundary(i):
        return i < 0 or i >= len(text) or not (text[i].isalpha() or text[i].isdecimal())
    out, i = [], 0
    by_len = sorted(phrases, key=len, reverse=True)
    while i < len(text):
        hit = None
        if boundary(i - 1):
            for p in by_len:
                if text.startswith(p, i) and boundary(i + len(p)):
                    hit = p
                    break
        if hit:
            out.append((i, i + len(hit), hit))
            i += len(hit)
        else:
            i += 1
    return out


def test_gazetteer_mentions_match_direct_scan(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    docs = read_table(spark, root, "doc_texts")
    gaz = read_table(spark, root, "gazetteer")
    labels = {}
    for r in gaz.collect():
        if r.phrase:
            labels[r.phrase] = min(labels.get(r.phrase, r.ner), r.ner)
    want = sorted((r.doc_id, b, e, p, labels[p]) for r in docs.collect() if r.text is not None
                  for b, e, p in _scan(r.text, list(labels)))
    got = sorted(tuple(r) for r in entities.gazetteer_mentions(docs, gaz).collect())
    assert got == want and len(got) > 0


def test_entity_label_counts_follow_mentions(spark):
    # Made-up documents and phrase list.
    docs = spark.createDataFrame([(1, "a", "Orrin Falls and Orrin Falls Water"), (2, "a", "Orrin Falls."),
                                  (3, "b", "xOrrin Falls")], "doc_id long, source string, text string")
    gaz = spark.createDataFrame([("Orrin Falls", "LOCATION"), ("Orrin Falls Water", "ORGANIZATION"),
                                 ("Orrin Falls", "MISC")], "phrase string, ner string")
    m = entities.gazetteer_mentions(docs, gaz)
    assert sorted((r.doc_id, r.begin, r.end, r.ner) for r in m.collect()) == \
        [(1, 0, 11, "LOCATION"), (1, 16, 33, "ORGANIZATION"), (2, 0, 11, "LOCATION")]
    c = {(r.source, r.ner): (r.n_mentions, r.n_docs, r.n_phrases) for r in entities.entity_label_counts(m, docs).collect()}
    assert c == {("a", "LOCATION"): (2, 2, 1), ("a", "ORGANIZATION"): (1, 1, 1)}


def test_caller_tagger_runs_per_row(spark):
    # Made-up texts; the tagger fails on one of them on purpose.
    docs = spark.createDataFrame([(1, "Visit Orrin Falls"), (2, "boom"), (3, None)], "doc_id long, text string")

    def tagger(text):
        if text == "boom":
            raise ValueError("bad row")
        i = text.find("Orrin Falls")
        return [{"text": "Orrin Falls", "ner": "LOCATION", "begin": i, "end": i + 11}] if i >= 0 else []

    got = {r.doc_id: r.nlp for r in entities.tag_with(docs, tagger).collect()}
    assert [(m.text, m.begin, m.end) for m in got[1]] == [("Orrin Falls", 6, 17)]
    assert got[2] is None and got[3] is None


def test_many_phrases_prefer_the_longest(spark):
    import random
    rng = random.Random(5)
    phrases = sorted({" ".join("".join(rng.choices("abc", k=rng.randrange(1, 4))) for _ in range(rng.randrange(1, 4))) for _ in range(20_000)})
    assert len(phrases) > 5000
    texts = [" ".join("".join(rng.choices("abcd", k=rng.randrange(1, 4))) for _ in range(30)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r.doc_id, r.begin, r.end, r.text) for r in entities.gazetteer_mentions(docs, spark.createDataFrame([(p, "X") for p in phrases], "phrase string, ner string")).collect())
    assert got == sorted((i, *hit) for i, t in enumerate(texts) for hit in _scan(t, phrases))
