"""Near-duplicate documents by word-set overlap, without comparing every pair.

Banded MinHash: each document's distinct tokens get ``bands × rows`` MinHash
values, all computed in one code-generated aggregate whose map-side partial
result is already one row per document.  Rows of one band are hashed into a
bucket key; two documents meet when they share a bucket in any band, which for
Jaccard ``J`` happens with probability ``1 - (1 - J**rows)**bands``: 0.997 at
J = 0.85, 0.84 at J = 0.7 and 0.03 at J = 0.3 with the defaults.

Most pairs that meet by chance are dropped where they meet, by set sizes and
small parity sketches that bound their Jaccard from above, so no pair that
counts is lost.  The others are checked exactly on the token sets.  Documents
of like size are packed together for that, and a set travels once to each pack
that holds a partner of it, not once a pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.operators.ids import dense_ids
from quire.session import saved

#: Longs in a set's parity sketch.
SKETCH_WORDS = 8
#: Terms that sets compared in one go hold together, give or take a factor of two.
PACK_TERMS = 1 << 17


def token_sets(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.array_distinct(T.tokenize(F.col("text"))).alias("terms"))


def _parity_sketch(token: str) -> list[F.Column]:
    """Aggregates of a set's parity sketch: each token flips one bit of ``SKETCH_WORDS`` longs.

    Bits that differ between two sketches need a token each that only one of
    the sets has, so they never outnumber the tokens that the sets don't share.
    """
    h = F.xxhash64(F.lit("sketch"), token)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(h, F.lit(64)).cast("int"))
    word = F.pmod(F.shiftright(h, 6), F.lit(SKETCH_WORDS))
    return [F.bit_xor(F.when(word == i, bit).otherwise(F.lit(0).cast("long"))).alias(f"s{i}") for i in range(SKETCH_WORDS)]


def _may_reach(threshold: float) -> F.Column:
    """Whether the Jaccard of ``a`` and ``b`` can be ``threshold``, by their sizes and sketches."""
    n_a, n_b = F.col("a.n"), F.col("b.n")
    differing = sum((F.bit_count(F.col(f"a.s{i}").bitwiseXOR(F.col(f"b.s{i}"))) for i in range(SKETCH_WORDS)), F.lit(0))
    # Unshared tokens are (1 - J) / (1 + J) of both sizes together; half a token allows for rounding.
    return ((F.least(n_a, n_b) + 0.5 >= threshold * F.greatest(n_a, n_b))
            & (differing <= (1 - threshold) / (1 + threshold) * (n_a + n_b) + 0.5))


def similar_pairs(docs: DataFrame, threshold: float = 0.7, min_terms: int = 5,
                  bands: int = 10, rows: int = 5) -> DataFrame:
    """``doc_a < doc_b`` pairs whose exact token-set Jaccard is at least ``threshold``."""
    # Used for signatures and for the exact check.
    sets = saved(token_sets(docs), "token_sets")
    return _checked(saved(candidates(sets, threshold, min_terms, bands, rows), "candidates"), sets, threshold)


def candidates(sets: DataFrame, threshold: float, min_terms: int, bands: int, rows: int) -> DataFrame:
    """Distinct ``doc_a < doc_b`` pairs that share a bucket and whose sketches allow ``threshold``."""
    n = bands * rows
    tokens = (sets.where(F.size("terms") >= min_terms)
                  .select("doc_id", F.explode_outer("terms").alias("t")).where(F.col("t").isNotNull()))
    # All n hash minimums in one code-generated aggregate.  A document's
    # tokens come from one row, hence one task, so the map-side partial
    # aggregate already leaves one row per document: the shuffle carries some
    # longs per document, never its tokens.
    sig = tokens.groupBy("doc_id").agg(F.count("t").alias("n"), *_parity_sketch("t"),
                                       *[F.min(F.xxhash64(F.lit(i), "t")).alias(f"h{i}") for i in range(n)])
    keys = F.array(*[F.xxhash64(F.lit(b), *[F.col(f"h{b * rows + r}") for r in range(rows)])
                     for b in range(bands)])
    sketch = [f"s{i}" for i in range(SKETCH_WORDS)]
    keyed = saved(sig.select("doc_id", "n", *sketch, F.posexplode_outer(keys).alias("band", "bucket")), "buckets")
    a, b = keyed.alias("a"), keyed.alias("b")
    return (a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket"))
                   & (F.col("a.doc_id") < F.col("b.doc_id")) & _may_reach(threshold))
             .select(F.col("a.doc_id").alias("doc_a"), F.col("b.doc_id").alias("doc_b")).distinct())


def _checked(cands: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The candidates whose exact Jaccard is at least ``threshold``."""
    firsts = (sets.join(cands.select(F.col("doc_a").alias("doc_id")).distinct(), "doc_id", "left_semi")
                  .select("doc_id", F.size("terms").alias("n")))
    # Each pack holds sets of one order of magnitude, PACK_TERMS terms or a single set.
    order = F.floor(F.log2(F.col("n"))).cast("int")
    place = F.floor(F.col("place") * F.pow(F.lit(2), order) / PACK_TERMS).cast("long")
    packed = saved(dense_ids(firsts, ["n", "doc_id"], "place").select(F.col("doc_id").alias("doc_a"), F.struct(order.alias("order"), place.alias("place")).alias("pack")), "packs")
    packs = (packed.join(sets.withColumnRenamed("doc_id", "doc_a"), "doc_a")
                   .groupBy("pack").agg(F.map_from_entries(F.collect_list(F.struct("doc_a", "terms"))).alias("held")))
    wanted = (cands.join(packed, "doc_a").groupBy("pack", "doc_b").agg(F.collect_list("doc_a").alias("partners"))
                   .join(sets.withColumnRenamed("doc_id", "doc_b"), "doc_b"))

    def overlap(doc_a):
        return F.struct(doc_a.alias("doc_a"), F.size(F.col("held")[doc_a]).alias("n_a"),
                        F.size(F.array_intersect(F.col("held")[doc_a], F.col("terms"))).alias("both"))

    return (wanted.join(packs, "pack").select("doc_b", F.size("terms").alias("n_b"), F.inline(F.transform("partners", overlap)))
                  .select("doc_a", "doc_b", (F.col("both") / (F.col("n_a") + F.col("n_b") - F.col("both"))).alias("jaccard"))
                  .where(F.col("jaccard") >= threshold))
