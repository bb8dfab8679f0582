"""Spreading small inputs over the cluster before CPU-heavy, row-local work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin rows over at least ``min_partitions`` (default: the core count).

    Only inputs read as fewer partitions than that (a few large files, or a
    single row group) are reshuffled, so that tokenising or decoding runs on
    every core.  Inputs that the scan already splits widely, as at scale,
    pass through with no added shuffle.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df
