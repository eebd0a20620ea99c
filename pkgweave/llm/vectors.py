"""Embedding vectors in Arrow batches as numpy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ENTRIES = 1 << 20


def finite_rows(lists: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose vector is neither null nor holds null or non-finite entries, and their matrix.

    Vectors with fewer than ``size`` entries are filled up with zeros.
    """
    lengths = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False), nan=-1).astype(np.int64)
    filled = np.maximum(lengths, 0)
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # null becomes nan
    row = np.repeat(np.arange(len(lists)), filled)
    place = np.arange(len(values)) - np.repeat(np.cumsum(filled) - filled, filled)
    good = lengths >= 0
    good[row[~np.isfinite(values)]] = False
    matrix = np.zeros((len(lists), size))
    matrix[row, place] = values
    return np.flatnonzero(good), matrix[good]


def blocks(rows: int, size: int) -> Iterator[slice]:
    """Ranges of rows that hold about ``ENTRIES`` entries each."""
    step = max(1, ENTRIES // max(1, size))
    return (slice(at, at + step) for at in range(0, rows, step))
