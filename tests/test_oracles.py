"""Each job with a DuckDB statement of its result must return the same rows."""

import math
import os

import duckdb
import pytest

from quire import oracles
from quire.plans import jobs

TABLES = ["link_queue", "pdf_fetches", "scrape_history", "doc_texts", "lexicon",
          "lemma_exceptions", "gazetteer", "stop_words"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _duck(sql, root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracles.all_sql()))
def test_job_matches_oracle(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"{root} missing")
    got = sorted((tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, root).collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in _duck(oracles.all_sql()[name], root)), key=repr)
    assert len(got) == len(want)
    assert got == want
