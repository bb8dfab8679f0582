"""Leaks against a plain edit-distance search, and planted changes."""
import random

import numpy as np

from quire.llm import decontaminate as D


def distance_within(text, piece):
    """Fewest edits that turn ``piece`` into any part of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(piece, 1):
        row, old = [i], row
        for j, d in enumerate(text, 1):
            row.append(min(old[j - 1] + (c != d), old[j] + 1, row[-1] + 1))
    return min(row)


def test_found_pieces_equal_a_full_search():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(400)]
    item = " ".join(rng.choices(words, k=14))[:80].strip()
    probes = D.build_probes([(5, item)])
    assert len(probes.texts) == 1
    budget, seen = int(D.edit_budget(len(item))), set()
    for _ in range(300):
        part = list(item)
        for _ in range(rng.randrange(0, 2 * budget + 2)):
            i = rng.randrange(len(part))
            part[i:i + 1] = rng.choice([[], [part[i], "z"], ["z"]])
        text = " ".join(rng.choices(words, k=rng.randrange(0, 30))) + " " + "".join(part) + " " + " ".join(rng.choices(words, k=5))
        data = np.frombuffer(text.encode(), np.uint8)
        normal = D.normalise(data, np.array([0, len(data)]))[0].tobytes().decode()
        want = distance_within(normal, item) <= budget
        assert (len(D.find_items(data, np.array([0, len(data)]), probes)[0]) > 0) == want
        seen.add(want)
    assert seen == {True, False}


def test_any_excerpt_of_an_item_is_found():
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(n))
    item = prose(60)
    probes, seen = D.build_probes([(5, item)]), set()
    for start in range(1, len(item) - 130, 3):
        for size in (70, 84, 87, 90, 101, 125):
            part = list(item[start:start + size])
            for _ in range(rng.randrange(0, 7)):
                i = rng.randrange(len(part))
                part[i:i + 1] = rng.choice([[], [part[i], "z"], ["z"]])
            text = f"{prose(7)} {''.join(part).strip()} {prose(7)}"
            near = range(max(start - 9, 0), start + max(size - 90, 0) + 10)
            want = size > 80 and any(distance_within(text, item[s:s + 90]) <= 4 for s in near) if start % 5 == 0 else None
            data = np.frombuffer(text.encode(), np.uint8)
            found = len(D.find_items(data, np.array([0, len(data)]), probes)[0]) > 0
            if want is not None:
                assert found == want, (start, size)
                seen.add((size, want))
            elif size < 80:
                assert not found
    assert {(90, True), (90, False), (101, True), (70, False)} <= seen


def test_long_repetitive_texts_take_bounded_memory():
    # Made-up texts that say one thing over and over, as the benchmark item does.
    import tracemalloc
    laugh, beat = "ha " * 400_000, "la la lo " * 130_000
    probes = D.build_probes([(1, "ha " * 30_000), (2, "la la lo " * 9_000), (3, "a question that nobody asks anywhere in these texts at all, or in any other text")])
    assert len(probes.grams) < 600
    for text, want in ((laugh, {0}), (beat, {1}), (laugh[:600_000] + beat[:600_000], {0, 1}), (("ha " * 5 + "words. ") * 3_000, set())):
        data = np.frombuffer(text.encode(), np.uint8)
        tracemalloc.start()
        found = D.find_items(data, np.array([0, len(data)]), probes)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert set(found[1].tolist()) == want
        assert peak < 1e9


def test_windows_leave_no_piece_out(monkeypatch):
    rng = random.Random(5)
    item = "".join(rng.choices("abe", k=300))                    # few symbols, so q-grams repeat by chance
    probes = D.build_probes([(1, item)])
    monkeypatch.setattr(D, "PAIRS_AT_ONCE", 50)
    for start in range(0, 1200, 37):
        text = "".join(rng.choices("cd ", k=start)) + item[100:200] + "".join(rng.choices("cd ", k=500))
        data = np.frombuffer(text.encode(), np.uint8)
        assert len(D.find_items(data, np.array([0, len(data)]), probes)[0]) == 1


def test_planted_passages(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, prose(40)) for i in range(30)] + [(90, None), (91, ""), (92, "short"), (93, "Ünïcödé wörds änd möre öf thëm hëre")]
    item = dict(items)
    docs = {0: (prose(50) + item[3] + prose(50), {3}), 1: (item[4].upper().replace(" ", ",\n  "), {4}), 2: (prose(300), set()), 3: (None, set()), 4: ("", set()),
            5: (prose(9) + " " + item[5][30:160] + " " + prose(9), {5}), 6: (item[6] + " " + prose(4000) + " " + item[7], {6, 7}), 7: ("short", set()),
            8: (" x ".join(item[8].split()[:3]) + prose(20), set()), 9: ("so: ünïcödé wörds, änd möre öf thëm hëre".replace("ü", "Ü"), {93})}
    frame = spark.createDataFrame([(i, t, "x") for i, (t, _) in docs.items()] * 2, "doc_id long, text string, items string")
    out = D.judge_leaks(frame, spark.createDataFrame([(*r, 1) for r in items * 2], "item_id long, text string, doc_id int")).collect()
    assert len(out) == 2 * len(docs)
    for r in out:
        assert set(r["items"]) == docs[r.doc_id][1], r.doc_id
        assert r.kept == (not docs[r.doc_id][1])
    assert D.judge_leaks(frame, spark.createDataFrame([], "item_id long, text string")).filter("kept").count() == len(out)
    assert D.judge_leaks(frame.filter("false"), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_blocks_of_the_benchmark_add_up(spark, monkeypatch):
    items = spark.createDataFrame([(i, f"item number {i} says something of its own, {i * 7919} times over") for i in range(20)], "item_id long, text string")
    docs = items.selectExpr("item_id as doc_id", "concat('before ', text, ' after') as text")
    monkeypatch.setattr(D, "BLOCK_CHARS", 200)
    assert all(r.doc_id in r["items"] for r in D.judge_leaks(docs, items).collect())
