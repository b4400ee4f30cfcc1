"""Connected components of a large graph: forests within tasks, then alternating star contraction."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtrecs.session import shared_root

# Ship this module's functions to executors by value, so they need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Edges that a task holds at a time, to reduce them to a forest.
EDGES_HELD = 1 << 20


def least_reached(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """For each of the nodes 0, 1, ... the smallest one that it reaches over the edges between ``a`` and ``b``."""
    least = np.arange(nodes)
    while True:
        low = np.minimum(least[a], least[b])
        if (low == least[a]).all() and (low == least[b]).all():
            return least
        np.minimum.at(least, least[a], low)
        np.minimum.at(least, least[b], low)
        while (least[least] != least).any():
            least = least[least]


def _stars(tables: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Edges ``(u, v)`` that link every node to the smallest one of its component in these edges."""
    table = pa.Table.from_batches(tables)
    ends = pa.chunked_array([*table.column(0).chunks, *table.column(1).chunks]).combine_chunks().dictionary_encode()
    order = pc.sort_indices(ends.dictionary)
    rank = np.empty(len(order), np.int64)
    rank[order.to_numpy()] = np.arange(len(order))
    code = rank[ends.indices.to_numpy()]
    least = least_reached(code[: len(table)], code[len(table) :], len(order))
    names, leaves = ends.dictionary.take(order), np.flatnonzero(least != np.arange(len(least)))
    return pa.RecordBatch.from_arrays([names.take(pa.array(leaves)), names.take(pa.array(least[leaves]))], ["u", "v"])


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= EDGES_HELD:
            held = [_stars(held)]
            rows = 0
    if held:
        yield _stars(held)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    Nodes may be numbers or texts. Every task first reduces its edges to a forest, and does so again after one shuffle,
    so that dense groups shrink to about an edge a node. What is left is merged into as few tasks as can hold it, and
    reduced once more; where one task holds all, that is the result. Otherwise each pass links the larger neighbours
    of a node, and the smaller ones, to the smallest node around it, until every node points at its component. The
    passes grow with the logarithm of what is left. No node's neighbours are ever
    gathered: a pass is an aggregation and a join, and each result is
    checkpointed, so a lost executor costs one pass. Loops, repeated edges and
    nulls are ignored; no edges give no rows.
    """
    shared_root(edges.sparkSession)
    ends = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    schema = ends.schema
    stars = ends.mapInArrow(_forest, schema).repartition("u").mapInArrow(_forest, schema).checkpoint()
    tasks = 1 + stars.count() // EDGES_HELD
    stars = stars.coalesce(tasks).mapInArrow(_forest, schema).checkpoint()
    while tasks > 1 and _unsettled(stars):
        around = stars.union(stars.select("v", "u"))
        least = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = around.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = small.union(least).distinct().checkpoint()
    return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).union(stars.select("v", "v").distinct())


def _unsettled(stars: DataFrame) -> bool:
    """Whether a node points at two others, or at one that points further."""
    ends = stars.select(F.col("u").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into"))
    ends = ends.union(stars.select("v", F.lit(0), F.lit(1)))
    return not ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where("out + into > 1").isEmpty()
