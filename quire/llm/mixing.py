"""Mixing sources to target weights, for documents that may belong to several sources.

Spark adds up words by membership pattern (the set of sources a document is
in).  A min-cost flow sends the patterns' words to the sources' quotas, where
each further repetition of a document costs more than the one before.  Then
every pattern's documents are taken in a seeded order until its words are used.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.parallel import spread
from quire.session import scratch_path

WEIGHTS = (5, 2, 1)
#: Words to take in all, as a share of those there are.
SHARE = 1.5
MAX_REPEATS = 2
SEED = 17
#: Bits of the seeded order by which words are added up before the last cut.
_BUCKET_BITS = 14
WORD = r"[^\x20\x09-\x0D]+"


def quotas(sizes: Mapping[str, int], total: float, weights: Sequence[float] = WEIGHTS,
           max_repeats: int = MAX_REPEATS) -> dict[str, float]:
    """``total`` words shared out among the sources. ``weights`` repeat over them in code point order.

    No source gets more than ``max_repeats`` times its size; what it can't
    take is shared out among the others by weight, until none is above.
    """
    weight = {s: float(weights[i % len(weights)]) for i, s in enumerate(sorted(sizes))}
    out, open_, left = {}, set(sizes), total
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit > max_repeats * sizes[s]}
        if not full:
            return out | {s: weight[s] * unit for s in open_}
        out |= {s: float(max_repeats * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def route(patterns: Mapping[tuple[str, ...], int], wanted: Mapping[str, int], max_repeats: int = MAX_REPEATS) -> dict[tuple[str, ...], int]:
    """Words to take of each pattern, at the least cost of repetition for the most quota filled.

    Repetition costs depend on the pattern alone and rise, so it is optimal to
    open one repetition of all patterns at a time and push all flow that fits.
    """
    spare, room = dict.fromkeys(patterns, 0), dict(wanted)
    flow: dict[tuple[tuple[str, ...], str], int] = {}
    into: dict[str, set[tuple[str, ...]]] = {s: set() for s in wanted}
    for _ in range(max_repeats):
        for p, size in patterns.items():
            spare[p] += size
            # What a pattern's own sources have room for needs no search.
            for s in p:
                amount = min(spare[p], room[s])
                if amount:
                    flow[p, s] = flow.get((p, s), 0) + amount
                    into[s].add(p)
                    spare[p] -= amount
                    room[s] -= amount
        while True:
            # Shortest path from a pattern with words left to a source with room.
            came: dict = {p: None for p in patterns if spare[p] > 0}
            queue, end = deque(came), None
            while queue and end is None:
                at = queue.popleft()
                for to in at if isinstance(at, tuple) else into[at]:
                    if to not in came and (to in room):
                        came[to] = at
                        if room[to] > 0:
                            end = to
                            break
                        queue.append(to)
                    elif isinstance(at, str) and to not in came:
                        came[to] = at
                        queue.append(to)
            if end is None:
                break
            path = [end]
            while came[path[-1]] is not None:
                path.append(came[path[-1]])
            path.reverse()
            amount = min([spare[path[0]], room[end], *(flow[path[i + 1], path[i]] for i in range(1, len(path) - 1, 2))])
            for a, b in zip(path, path[1:]):
                if isinstance(a, tuple):
                    flow[a, b] = flow.get((a, b), 0) + amount
                    into[b].add(a)
                else:
                    flow[b, a] -= amount
                    if not flow[b, a]:
                        into[a].discard(b)
            spare[path[0]] -= amount
            room[end] -= amount
    out = dict.fromkeys(patterns, 0)
    for (p, _), amount in flow.items():
        out[p] += amount
    return out


def mix_sources(docs: DataFrame, memberships: Column, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """Decide how many words the mix takes of every document; ``memberships`` is its array of source names.

    Returns ``row`` (the input row), ``size`` (its words), ``taken`` (words
    taken, repeats counted, at most ``max_repeats`` times its size) and
    ``sources``, with the name, size and target of each of its sources.
    Documents are taken whole, but for one in each pattern, of which the mix
    takes the words that are still wanted.  The same rows, weights and seed
    always give the same mix.

    A null text has no words.  A document without sources is never taken.
    Repeated rows count each, and share alike where the cut falls on them.  An
    empty table gives an empty result.  One total per pattern reaches the
    driver: patterns come from the list of sources, not from the documents.
    """
    spark = docs.sparkSession
    order = F.xxhash64(F.lit(seed), F.col("row.doc_id"))
    rows = (spread(docs).select(F.struct("*").alias("row"), F.array_sort(F.array_distinct(F.array_compact(F.coalesce(memberships, F.array().cast("array<string>"))))).alias("pattern"))
            .withColumn("order", order).withColumn("size", F.coalesce(F.regexp_count("row.text", F.lit(WORD)), F.lit(0)).cast("long")))
    path = scratch_path(spark, "mixing")
    rows.select("pattern", "order", "size").write.parquet(path)
    sized = spark.read.parquet(path).withColumn("bucket", F.shiftright("order", 64 - _BUCKET_BITS))

    patterns = dict(sorted((tuple(r["pattern"]), r["size"]) for r in sized.groupBy("pattern").agg(F.sum("size").alias("size")).collect()))
    sizes: dict[str, int] = {}
    for pattern, size in patterns.items():
        for source in pattern:
            sizes[source] = sizes.get(source, 0) + size
    wanted = quotas(sizes, share * sum(n for p, n in patterns.items() if p), weights, max_repeats)
    taken = route(patterns, {s: round(w) for s, w in wanted.items()}, max_repeats)
    plan = spark.createDataFrame(
        [(list(p), taken[p] // max(size, 1), taken[p] % max(size, 1), [(s, sizes[s], wanted[s]) for s in p]) for p, size in patterns.items()],
        "pattern array<string>, whole long, rest long, sources array<struct<name:string,size:long,target:double>>")

    # The order value at which each pattern's remaining words run out: first its bucket, then its value.
    cut = sized
    for step in ("bucket", "order"):
        totals = cut.groupBy("pattern", step).agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        running = totals.withColumn("before", F.expr(f"sum(size) over (partition by pattern order by {step}) - size"))
        left = plan if step == "bucket" else cuts
        cuts = (running.join(F.broadcast(left.select("pattern", "rest")), "pattern")
                .filter("before <= rest and rest < before + size")
                .select("pattern", F.col(step).alias(f"cut_{step}"), (F.col("rest") - F.col("before")).alias("rest"), "rows"))
        cut = cut.join(F.broadcast(cuts.select("pattern", F.col(f"cut_{step}").alias("at"))), "pattern").filter(F.col(step) == F.col("at")).drop("at")
    plan = plan.drop("rest").join(cuts, "pattern", "left")
    more = (F.when(F.col("order") < F.col("cut_order"), F.col("size"))
            .when(F.col("order") == F.col("cut_order"), F.least("size", F.floor(F.col("rest") / F.col("rows")))).otherwise(0))
    return (rows.join(F.broadcast(plan), "pattern")
            .select("row", "size", (F.col("whole") * F.col("size") + F.coalesce(more, F.lit(0))).cast("long").alias("taken"), "sources"))
