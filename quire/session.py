"""Session helpers: shared scratch storage and shipping this package to workers."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_shipped: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only when a local session leaves it unset is a fresh local folder created
    and registered.  On a cluster, executors couldn't share such a folder, so
    there the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            root = tempfile.mkdtemp(prefix="quire-ckpt-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint root for one job's output."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/quire/{name}/{uuid.uuid4().hex}"


def saved(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to scratch storage and read back, for several uses of one result."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def table_path_for(spark: SparkSession, name: str, root: str) -> str:
    """The lasting place under the checkpoint root of the table ``name`` that is kept for the inputs in ``root``."""
    key = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark).rstrip('/')}/quire/tables/{name}-{key}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (``addPyFile``)."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _shipped:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    tmp = tempfile.mkdtemp(prefix="quire-zip-")
    zpath = os.path.join(tmp, "quire.zip")
    with zipfile.ZipFile(zpath, "w") as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)
    _shipped.add(key)
