"""Small helpers for numbers in flat arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def ranges(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions from each begin up to its end, one range after the other."""
    sizes = ends - begins
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """``values`` dealt to lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values))


def slices(batches: Iterator[pa.RecordBatch], column: int, most: int, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Consecutive rows whose lists in ``column`` hold at most ``most`` values together, but for single longer ones."""
    for batch in batches:
        ends, at = np.cumsum(batch.column(column).value_lengths().fill_null(0).to_numpy()), 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = min(at + rows, max(at + 1, int(np.searchsorted(ends, before + most, side="right"))))
            yield batch.slice(at, end - at)
            at = end
