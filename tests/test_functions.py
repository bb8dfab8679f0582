import datetime as dt

import pytest
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.functions import urls
from quire.functions.pages import select_pages_expr, select_pages_py
from quire.functions.stemmers import porter_stem, snowball_stem


def _one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


def test_tokenize_known_answer(spark):
    text = 'I don\'t re-use x2 forms, Élan\'s "tax" form.'
    assert _one(spark, T.tokenize(F.col("v")), text) == ["i", "do", "forms", "élan", "tax", "form"]
    assert _one(spark, T.tokenize(F.col("v")), None) is None


def test_url_functions(spark):
    assert [_one(spark, urls.is_pdf_url(F.col("v")), u) for u in ["a.pdf", "a.pdf.html", "x?f=a.pdf", "A.PDF"]] \
        == [True, True, True, False]
    assert _one(spark, urls.url_file_name(F.col("v")), "http://h/d/a b[1].pdf;v=1?x=a/b#p") == "a_b[1].pdf"
    assert _one(spark, urls.url_file_name(F.col("v")), "#top") == ""
    assert _one(spark, urls.escape_url(F.col("v")), " a b+%20 ") == "%20a%20b+%20%20"


def test_substring_counts(spark):
    cases = [("aaaaa", "aa", False, 2), ("a.b.c", ".", False, 2), ("abc", "", False, 4), ("AA", "A", True, 0)]
    for text, needle, lower, want in cases:
        got = _one(spark, T.count_substrings(F.col("v"), [needle], lower)[0]["count"], text)
        assert got == want


def test_time_label_is_utc_and_unpadded(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = dt.datetime(2024, 1, 5, 3, 7, 9, 120, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,)], "t timestamp")
        row = df.select(T.time_label("t").alias("a"), T.time_label("t", extended=True).alias("b")).first()
        assert (row.a, row.b) == ("1_5_3_7", "1_5_3_7_9_120")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_stemmers_known_answers():
    words = "caresses ponies hopping fairly generously was".split()
    assert [porter_stem(w) for w in words] == "caress poni hop fairli gener wa".split()
    assert [snowball_stem(w) for w in words] == "caress poni hop fair generous was".split()


def test_page_selection_known_answers():
    assert select_pages_py(5, "u", 0, 2, 3) == [1, 2, 3, 4, 5]
    sel = select_pages_py(10, "u", 0, 2, 3)
    assert sel[:2] == [1, 2] and len(sel) == 5 and sel == sorted(set(sel)) and all(3 <= p <= 10 for p in sel[2:])


@pytest.mark.parametrize("compat", [False, True])
def test_page_selection_expression_matches_python(spark, compat):
    rows = [(n, f"https://h/doc {n}.pdf") for n in range(0, 40)]
    df = spark.createDataFrame(rows, "n int, u string")
    for maxpages, base, k in [(0, 2, 3), (5, 2, 3), (3, 0, 4), (0, 0, 0), (2, 1, 1)]:
        got = {r.n: r.s for r in df.select("n", select_pages_expr(F.col("n"), F.col("u"), maxpages, base, k,
                                                                  "7", compat).alias("s")).collect()}
        for n, u in rows:
            assert got[n] == select_pages_py(n, u, maxpages, base, k, "7", compat), (n, maxpages, base, k)


def test_cap_on_links(spark):
    import datetime as dt
    from quire.operators import links
    from quire.schemas import LINK_QUEUE
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(s, t0, "p", f"https://h/{s}.pdf", "c") for s in range(0, 3000, 3)]
    q = spark.createDataFrame(rows + rows[:50], LINK_QUEUE).repartition(4)
    assert sorted(r.seq for r in links.limit_links(q, 700).collect()) == list(range(0, 2100, 3))
    assert links.limit_links(q, 0).count() == 0 and links.limit_links(q, 5000).count() == 1000


def test_words_keep_to_letters_and_single_characters(spark):
    from quire.functions import text as T
    row = spark.createDataFrame([("form\u2028 good ΟΔΟΣ İki form\u0085",)], "t string").select(
        T.tokenize("t").alias("w"), T.count_substrings("t", ["σ", "i"], force_lower=True).alias("n")).first()
    assert row.w == ["good", "οδοσ", "iki"]
    assert [x["count"] for x in row.n] == [1, 2]


def test_file_name_ignores_all_of_the_query(spark):
    from quire.functions import urls
    names = {"http://h/a.pdf?x=1\ny/z": "a.pdf", "http://h/b c.pdf#p\n/q": "b_c.pdf", "http://h/d.pdf;s=1": "d.pdf"}
    frame = spark.createDataFrame([(u,) for u in names], "u string")
    assert {r.u: r.n for r in frame.select("u", urls.url_file_name("u").alias("n")).collect()} == names
