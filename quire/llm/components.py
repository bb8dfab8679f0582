"""Connected components of a graph held as a table of edges, by alternating star operations.

Each round hangs every node's neighbours on the smallest of them, so paths
shorten exponentially and the table never grows.  Rounds are written to the
shared scratch folder, which cuts their lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import scratch_path


def _hang(edges: DataFrame) -> DataFrame:
    """(a, b, low): each edge with the smallest neighbour of a, or a itself."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(low, "a").select("a", "b", F.least("a", "low").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), both long.

    A component is named by its smallest node.  Edges from a node to itself or
    with a null end are ignored, and repeated edges do no harm.
    """
    spark = edges.sparkSession
    root, done = scratch_path(spark, "components"), None
    # Written once, since every round reads its edges from both ends.
    edges.select("a", "b").filter("a != b").write.parquet(f"{root}/given")
    edges = spark.read.parquet(f"{root}/given")
    for turn in range(100):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = _hang(both).filter("b > a and b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = _hang(stars.distinct())
        small = (hung.select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a != b")
                 .unionByName(hung.select("a", F.col("low").alias("b")))).distinct()
        path = f"{root}/{turn}"
        small.write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == done:
            break
        done = now
    else:
        raise ArithmeticError("connected components did not settle")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
