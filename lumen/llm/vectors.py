"""Embedding vectors in whole numbers, so that products and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Components are held within this range, so that sums over thousands of them fit 64 bits.
LARGEST = 1 << 22


def is_finite(vector: str) -> Column:
    """Whether a vector is there and holds no null, NaN or infinity."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def in_whole_numbers(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` for each component x, held within +-``LARGEST``."""
    most = F.lit(float(LARGEST))
    return F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, most), -most)).cast("int"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column of equally long lists."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), len(flat) // max(1, len(column)))
