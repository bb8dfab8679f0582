"""Dense, gap-free ids in a global sort order, without a single-partition window.

A global ``row_number()`` with no partitioning funnels every row through one
task.  Instead the rows are range-partitioned on the sort key and sorted
within each range; a row's position inside its range is the low part of
``monotonically_increasing_id`` (which encodes partition and in-partition
position).  The ranged rows are checkpointed once, one count per range is
collected to compute offsets, and ``id = offset[range] + position``.  What
reaches the driver is bounded by the number of partitions, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def dense_ids(df: DataFrame, order_cols: list[str], id_col: str,
              num_partitions: int | None = None) -> DataFrame:
    """Append ``id_col``: the 0-based position of each row in ``order_cols`` order.

    ``order_cols`` must identify rows uniquely (deduplicate first), which also
    keeps the ids stable across task retries.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn("_range", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
                .checkpoint(eager=True))
    counts = {r["_range"]: r["n"] for r in
              ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = [], 0
    for rng in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(rng, 0)
    offset = F.array(*[F.lit(o).cast("long") for o in offsets])[F.col("_range")] if offsets \
        else F.lit(0).cast("long")
    return ranged.withColumn(id_col, (offset + F.col("_pos")).cast("long")).drop("_range", "_pos")
