"""Readers for the input tables, always with a declared schema (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_links(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The link queue as stored: every delivery, in arrival (``seq``) order.

    Parquet, CSV and JSON queues are read with the same declared schema.
    """
    from quire.schemas import LINK_QUEUE
    if fmt == "parquet":
        df = read_table(spark, root, "link_queue")
    else:
        reader = spark.read.schema(LINK_QUEUE)
        df = reader.option("header", True).csv(root) if fmt == "csv" else reader.json(root)
    return df.select("seq", "from_page", "pdf_url").orderBy("seq")
