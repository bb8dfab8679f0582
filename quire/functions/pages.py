"""Which pages of a document to scrape.

With ``n`` pages present, ``base`` leading pages and a sample of ``k``:
sampling applies only when ``k > 0`` and ``n - base > k``; the sample is the
``k`` pages of ``base+1..n`` with the smallest lower-case hex MD5 of
``seed:url:page``, so it is stable across task retries and reruns.  Pages
come out in page order; ``maxpages > 0`` keeps the first ``maxpages``.

``compat`` reproduces the legacy scraper's selection: every sampled-mode candidate is
shifted by one (its reader took 1-based numbers as 0-based), those beyond
``n`` are dropped, and the cap stops after the first page numbered at least
``maxpages`` rather than after ``maxpages`` pages.

The same rule exists twice on purpose: as a Spark expression for the page
selection tables, and in Python for the decoder, which uses it to render only
the selected pages.  Tests hold the two to the same answers.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F


def select_pages_py(n: int, url: str, maxpages: int = 0, base: int = 0, k: int = 0,
                    seed: str = "7", compat: bool = False) -> list[int]:
    if n is None or n <= 0:
        return []
    if k > 0 and n - base > k:
        def rank(p):
            return hashlib.md5(f"{seed}:{url}:{p}".encode("utf-8")).hexdigest(), p
        sample = sorted(range(base + 1, n + 1), key=rank)[:k]
        cands = sorted(list(range(1, base + 1)) + sample)
        if compat:
            shifted = [c + 1 for c in cands if c + 1 <= n]
            if maxpages <= 0:
                return shifted
            kept = []
            for c in shifted:
                kept.append(c)
                if c >= maxpages:
                    break
            return kept
    else:
        cands = list(range(1, n + 1))
    return cands[:maxpages] if maxpages > 0 else cands


def select_pages_expr(n: Column, url: Column, maxpages: int = 0, base: int = 0, k: int = 0,
                      seed: str = "7", compat: bool = False) -> Column:
    """Selected page numbers as ``array<int>``, in page order (native expression)."""
    def seq(lo, hi):
        # sequence(1, 0) counts down; guard empty ranges explicitly.
        return F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))

    n = n.cast("int")
    every = seq(F.lit(1), n)
    if k > 0:
        ranked = F.transform(
            seq(F.lit(base + 1), n),
            lambda p: F.struct(F.md5(F.concat_ws(":", F.lit(seed), url, p.cast("string"))).alias("h"),
                               p.alias("p")))
        sample = F.transform(F.slice(F.array_sort(ranked), 1, k), lambda s: s["p"])
        cands = F.array_sort(F.concat(seq(F.lit(1), F.lit(base)), sample))
        sampled = n - F.lit(base) > F.lit(k)
        if compat:
            shifted = F.filter(F.transform(cands, lambda c: c + 1), lambda c: c <= n)
            if maxpages > 0:
                # Keep up to and including the first page numbered >= maxpages.
                first_big = F.array_position(F.transform(shifted, lambda c: c >= maxpages), True)
                shifted = F.when(first_big > 0, F.slice(shifted, 1, first_big)).otherwise(shifted)
            chosen = F.when(sampled, shifted).otherwise(
                F.slice(every, 1, maxpages) if maxpages > 0 else every)
            return F.when(n > 0, chosen).otherwise(F.array().cast("array<int>"))
        chosen = F.when(sampled, cands).otherwise(every)
    else:
        chosen = every
    if maxpages > 0:
        chosen = F.slice(chosen, 1, maxpages)
    return F.when(n > 0, chosen).otherwise(F.array().cast("array<int>"))
