"""Lasting tables that survive failed runs: replaced as a whole, or grown by parts.

A table that is replaced keeps numbered versions, of which the newest complete
one counts.  A table that grows consists of numbered parts, each written once.
Spark's commit marks a version or part complete, so a run that fails halfway
leaves the table as it was, and damaged files raise an error instead of passing
for an empty table.  Nothing that an earlier run wrote is changed or removed.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _complete_versions(spark: SparkSession, path: str) -> tuple[int, list[int]]:
    """The highest number in use, and the numbers of complete versions."""
    jvm = spark._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return 0, []
    found = {int(s.getPath().getName().split("=")[1]): s.getPath() for s in files.listStatus(folder)
             if s.getPath().getName().startswith("version=")}
    done = [n for n, p in found.items() if files.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    return max(found, default=0), sorted(done)


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The table's newest complete version, or None when there is none yet."""
    done = _complete_versions(spark, path)[1]
    return spark.read.parquet(f"{path}/version={done[-1]}") if done else None


def write_next(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as the table's next version and return it as stored."""
    spark = rows.sparkSession
    target = f"{path}/version={_complete_versions(spark, path)[0] + 1}"
    rows.write.parquet(target)
    return spark.read.parquet(target)


def _complete_parts(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder of each complete part, by number."""
    jvm = spark._jvm
    files = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    marks = files.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/part=*/attempt=*/_SUCCESS")) or []
    found: dict[int, str] = {}
    for folder in sorted(m.getPath().getParent().toString() for m in marks):
        found.setdefault(int(folder.split("/part=")[-1].split("/")[0]), folder)
    return found


def write_part(rows: DataFrame, path: str, number: int) -> None:
    """Write ``rows`` as the growing table's part ``number``, unless that part is complete already."""
    if number not in _complete_parts(rows.sparkSession, path):
        rows.write.parquet(f"{path}/part={number}/attempt={uuid.uuid4().hex}")


def next_part(spark: SparkSession, path: str) -> int:
    return max(_complete_parts(spark, path), default=-1) + 1


def read_parts(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """All complete parts (or those numbered below ``before``) with their number as ``part``; None when there are none."""
    folders = [folder for n, folder in sorted(_complete_parts(spark, path).items()) if before is None or n < before]
    if not folders:
        return None
    return spark.read.option("basePath", path).parquet(*folders).withColumn("part", F.col("part").cast("int")).drop("attempt")


def table_stamp(spark: SparkSession, *paths: str) -> str:
    """A digest of the tables' files, sizes and times: it changes when a table does."""
    jvm, seen = spark._jvm, hashlib.sha256()
    for path in paths:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(folder, True)
        lines = []
        while found.hasNext():
            s = found.next()
            lines.append(f"{s.getPath()} {s.getLen()} {s.getModificationTime()}")
        for line in sorted(lines):
            seen.update(line.encode() + b"\0")
    return seen.hexdigest()[:32]
