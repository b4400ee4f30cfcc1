"""Counting keys over blocks of rows, and telling each block what was counted for its own keys.

A block is what one Arrow batch of texts holds. It counts its keys itself and sends each cell the
sorted keys that belong there, twice: first copies are merged, and second ones, which are sorted
behind them, are answered one block at a time. So a cell holds its distinct keys and a few blocks at
once, however many blocks there are, and a key that every row has costs no more than one number a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Blocks merged at a time.
FAN_IN = 64
# Rows of a block: its own state (cell -1), and its keys by cell.
BLOCK_ROWS = "block long, cell int, keys binary, counts binary, state binary"
BLOCK_SCHEMA = pa.schema([("block", pa.int64()), ("cell", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()), ("state", pa.binary())])

Runs = list[tuple[np.ndarray, np.ndarray]]


def squeeze(values: np.ndarray) -> bytes:
    data = np.ascontiguousarray(values).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def restore(data: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True), dtype)


def squeeze_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as their differences, whose high bytes are mostly zero, byte by byte of equal weight."""
    return squeeze(np.diff(keys, prepend=0).view(np.uint8).reshape(-1, 8).T)


def restore_keys(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(restore(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel())


def pack_state(columns: dict[str, pa.Array]) -> bytes:
    """Columns of any lengths as one compressed value."""
    lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in map(pa.array, columns.values())]
    batch = pa.RecordBatch.from_arrays(lists, list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack_state(data: bytes) -> dict[str, pa.Array]:
    batch = pa.ipc.open_stream(data).read_next_batch()
    return {name: batch.column(name).flatten() for name in batch.schema.names}


def new_block(k: int) -> int:
    """The number of a task's k-th block."""
    return (TaskContext.get().partitionId() << 32) + k


def cell_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def by_cell(keys: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """The order in which the answers to a block's keys come back."""
    return np.lexsort((keys, cell))


def block_rows(block: int, keys: np.ndarray, counts: np.ndarray, cell: np.ndarray, state: bytes) -> pa.RecordBatch:
    """The rows of a block, whose distinct ``keys`` are in the order of ``by_cell``."""
    used, first = np.unique(cell, return_index=True)
    cuts = [*first.tolist(), len(cell)]
    packed = [squeeze_keys(keys[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    numbers = [squeeze(counts[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    none = [None] * len(used)
    columns = [[block] * (len(used) + 1), [-1, *used.tolist()], [None, *packed], [None, *numbers], [state, *none]]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, BLOCK_SCHEMA)], schema=BLOCK_SCHEMA)


def _answer(merge: Callable[[Runs], tuple], answers: Callable) -> Callable:
    def run(batches):
        cell, waiting, reply = None, [], None
        for batch in batches:
            out = []
            for block, at, asked, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if at != cell:
                    cell, waiting, reply = at, [], None
                keys = restore_keys(keys)
                if not asked:
                    waiting.append((keys, restore(counts, np.int64)))
                    if len(waiting) == FAN_IN:
                        waiting = [merge(waiting)]
                else:
                    reply = reply or answers(*merge(waiting))
                    waiting = []
                    out.append((block, cell, squeeze(reply(keys))))
            if out:
                kinds = (pa.int64(), pa.int32(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["block", "cell", "answers"])

    return run


def answered(blocks: DataFrame, merge: Callable[[Runs], tuple], answers: Callable) -> DataFrame:
    """The state of each block with the answers to its keys, sorted for ``blocks_of``.

    ``merge`` adds up runs of sorted keys and their counts. ``answers`` gets all keys of a cell
    and what was counted, and returns the function that answers a block's keys, asked in the order of the blocks.
    """
    parts = cell_count(blocks.sparkSession)
    twice = blocks.where("cell >= 0").withColumn("asked", F.explode(F.array(F.lit(False), F.lit(True))))
    sent = twice.select("block", "cell", "asked", "keys", F.when(~F.col("asked"), F.col("counts")).alias("counts"))
    sent = sent.repartition(parts, "cell").sortWithinPartitions("cell", "asked", "block")
    found = sent.mapInArrow(_answer(merge, answers), "block long, cell int, answers binary")
    states = blocks.where("cell = -1").select("block", "cell", F.col("state").alias("answers"))
    return states.union(found).repartition(parts, "block").sortWithinPartitions("block", "cell")


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict[str, pa.Array], np.ndarray]]:
    """Number, state and answers of each block of a partition that ``answered`` has sorted."""
    block, state, found = None, None, []
    for batch in batches:
        for own, cell, data in zip(*(batch.column(c).to_pylist() for c in ("block", "cell", "answers"))):
            if cell >= 0:
                found.append(restore(data, np.int64))
                continue
            if state:
                yield block, unpack_state(state), np.concatenate([np.zeros(0, np.int64), *found])
            block, state, found = own, data, []
    if state:
        yield block, unpack_state(state), np.concatenate([np.zeros(0, np.int64), *found])
