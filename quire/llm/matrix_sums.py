"""Sum matrices that many tasks have made, line by line, without bringing them all to one place."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = "size int, line int, entries array<double>"


def as_lines(size: int, matrix: np.ndarray) -> pa.RecordBatch:
    """The upper triangle of one task's symmetric matrix, one row a line, for :func:`summed`; ``size`` names the matrix."""
    lines = [matrix[i, i:] for i in range(len(matrix))]
    return pa.record_batch([pa.array(np.full(len(lines), size), pa.int32()), pa.array(np.arange(len(lines)), pa.int32()),
                            pa.array(lines, pa.list_(pa.float64()))], ["size", "line", "entries"])


def summed(lines: DataFrame) -> dict[int, np.ndarray]:
    """The symmetric matrices that ``lines`` (rows of ``SCHEMA``) add up to, by name.

    One line of all tasks is summed at a time; only the sums reach the driver.
    """
    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for part in parts:
            if part.num_rows:
                key = part.slice(0, 1)
                total = total + part.column("entries").flatten().to_numpy().reshape(part.num_rows, -1).sum(axis=0)
        yield pa.record_batch([key.column("size"), key.column("line"), pa.array([total], pa.list_(pa.float64()))], ["size", "line", "entries"])

    out: dict[int, np.ndarray] = {}
    for row in lines.groupBy("size", "line").applyInArrow(add, SCHEMA).collect():
        matrix = out.setdefault(row.size, np.zeros((row.line + len(row.entries),) * 2))
        matrix[row.line, row.line:] = matrix[row.line:, row.line] = row.entries
    return out
