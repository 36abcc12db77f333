"""Columns of embedding vectors as exact integer matrices.

Quantised vectors make sums and distances exact, so results don't depend on how Spark cut the
rows into tasks. A vector that is null, empty, or holds a null, NaN or infinite component is left out.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanlens.session import workspace

SCALE = 256
#: Whole numbers up to this are exact in double precision, and so are sums that stay below it.
EXACT = 1 << 53


def whole(batch: pa.RecordBatch, column: str, scale: int = SCALE) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors of a batch, and their components times ``scale``, rounded down.

    Vectors of different lengths in one batch are an error.
    """
    lists = batch.column(column)
    values = lists.flatten()
    numbers = values.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    rows = np.repeat(np.arange(len(sizes)), sizes)
    bad = np.zeros(len(sizes), bool)
    bad[rows[~np.isfinite(numbers)]] = True
    kept = np.flatnonzero((sizes > 0) & ~bad)
    widths = np.unique(sizes[kept])
    if len(widths) > 1:
        raise ValueError(f"Vectors of different lengths: {widths.tolist()}")
    inside = np.floor(numbers[((sizes > 0) & ~bad)[rows]] * scale).astype(np.int64)
    return kept, inside.reshape(len(kept), int(widths[0]) if len(kept) else 0)


def lists(matrix: np.ndarray) -> pa.ListArray:
    """An Arrow column with one list for each row of a matrix."""
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()))


def matrix(column: pa.ListArray) -> np.ndarray:
    """The matrix that :func:`lists` turned into a column."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)


def blocks(batches: Iterator[pa.RecordBatch], rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut into parts of ``rows`` at most, which bounds the memory of what is computed from them."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def saved(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a new folder of the shared workspace and read them back, so that lost executors don't repeat the
    work."""
    path = workspace(rows.sparkSession, name, uuid.uuid4().hex)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
