"""Walking the groups of sorted partitions as Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sorted_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, for partitions sorted by the integer column ``key``.

    Yields a table and the offsets of its groups (one more than groups). The
    last group of a batch waits for the next one, so a group is never cut.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if waiting and keys[0] != waiting[-1].column(key)[0].as_py():
            yield _cut(waiting, key)
            waiting = []
        if last:
            yield _cut([*waiting, batch.slice(0, last)], key)
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield _cut(waiting, key)


def _cut(batches: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    keys = table.column(key).to_numpy()
    return table, np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]


def list_values(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The items of a list column whose rows have equal lengths, one row each."""
    rows = len(column)
    chunk = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return chunk.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(rows, -1)


def ragged(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A list column from the items of all rows and each row's number of items."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))
