"""URL rules against a plain reading of them, and the models on hosts that differ by their look."""
import random

from pyspark.sql import functions as F

from quire.llm import url_filter as U
from quire.llm.jobs import URL_RULES


def plain(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = path = ""
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, rest = rest[:end].translate({c: c + 32 for c in range(65, 91)}), rest[end:]
    path = rest[:min([rest.find(c) for c in "?#" if c in rest] or [len(rest)])]
    fits = [r for r, _ in URL_RULES if (host == r.split("/", 1)[0] or host.endswith("." + r.split("/", 1)[0])) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_parts_and_rules(spark):
    urls = [None, "", "example.net/en/", "http://", "http://Example.NET/en/x?q#f", "http://example.net", "http://example.net/", "x://a.b.example.com/de/1",
            "http://notexample.com/de/", "http://example.com/de", "http://org/fr/", "http://a.org/fr/?x://net/", "http://é.net/\n/x", "a\n://net/x", "http://net?a/b",
            "http://NET/://example.net/en/", "http://h" + "x" * 50_000 + ".net/"]
    frame = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] * 2, "page_id long, url string, host string")
    out = U.filter_urls(frame, URL_RULES).collect()
    assert len(out) == 2 * len(urls)
    for r in out:
        assert (r.host, r.path, r.rule) == plain(urls[r.page_id]), urls[r.page_id]
        assert r.verdict == (dict(URL_RULES)[r.rule] if r.rule else U.BLOCK if not r.host else r.verdict)
    assert U.filter_urls(frame.filter("false"), URL_RULES).count() == 0


def test_models_generalise(spark):
    rng = random.Random(6)
    # Made-up hosts: good ones are words, bad ones are strings of digits and dashes.
    good = ["".join(rng.choices("aeioulnrst", k=8)) for _ in range(600)]
    bad = ["-".join("".join(rng.choices("xz0123456789", k=3)) for _ in range(3)) for _ in range(600)]
    urls = [(f"http://{h}.{'good' if i < 400 else 'test'}/p", "allow") for i, h in enumerate(good)] + [(f"http://{h}.{'bad' if i < 400 else 'test'}/p", "block") for i, h in enumerate(bad)]
    frame = spark.createDataFrame([(i, u, v) for i, (u, v) in enumerate(urls)], "page_id long, url string, truth string")
    out = U.filter_urls(frame, [("good/", U.ALLOW), ("bad/", U.BLOCK)]).filter("rule is null").join(frame.select("page_id", "truth"), "page_id")
    assert out.agg(F.avg((F.col("verdict") == F.col("truth")).cast("int"))).first()[0] > 0.95
