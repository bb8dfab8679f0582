"""Vectors held in array columns: which ones can be used, and batches of them as whole numbers.

Entries are taken to a grid of 1/64 by ``floor(64 * entry)``, so that sums and
squared distances are exact and the same on every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

STEPS = 64
#: Beyond this, 64-bit whole numbers could not hold a squared distance.
MAX_ENTRY = 1 << 21


def usable(vector: Column) -> Column:
    """Whether a vector isn't null and all its entries are finite numbers within ±``MAX_ENTRY``."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) <= MAX_ENTRY)), F.lit(False))


def on_grid(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length among the (usable) vectors: their positions, and a matrix with one grid vector a row."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = vectors.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, np.floor(STEPS * entries[starts[rows][:, None] + np.arange(size)].astype(np.float64)).astype(np.int64)
