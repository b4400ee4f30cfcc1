"""Text columns as byte arrays: slicing Arrow batches and hashing words for whole batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_BYTES = 2 << 20
BATCH_BYTES = 8 << 20


def set_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches that workers get by size, so that long texts do not fill their memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


# Word separators: space, and tab to carriage return.
_IS_WORD_BYTE = np.ones(256, dtype=bool)
_IS_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False

# A random 64-bit value for each byte, and 0 for those that end what is hashed.
_ANY = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
EXACT_WORDS = np.where(_IS_WORD_BYTE, _ANY, np.uint64(0))
FOLDED_WORDS = EXACT_WORDS.copy()
FOLDED_WORDS[65:91] = FOLDED_WORDS[97:123]
LINES = _ANY.copy()
LINES[10] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes.

    Yields the first row, the UTF-8 bytes of the run, and the offsets of its
    rows in them (one more than rows). Null counts as an empty text; a longer
    text forms a run of its own.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string()).cast(pa.large_binary())
    rows = len(column)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + rows + 1] if rows else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every word of a slice, and for each row the index of its first word (one more than rows)."""
    inside = _IS_WORD_BYTE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[rows] = inside[rows]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


def hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word or line from its start on: ``values`` says for which, and whether A-Z equal a-z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    spans = np.diff(starts, append=len(data))
    powers = np.multiply.accumulate(np.full(int(spans.max()), _STEP))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    return mix(np.add.reduceat(values[data[starts[0] :]] * powers[place], starts - starts[0]))
