"""Near-duplicate vectors: Euclidean p-stable hashing, then exact cosines.

Each table projects the normalised vectors on random Gaussian directions and cuts the lines
into equal steps; vectors in one cell of a table are compared. A pair that shares
cells in several tables is counted in the first of them only, so links can be summed without ever listing pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtrecs.llm.arrow_groups import list_values, sorted_runs
from courtrecs.llm.arrow_text import mix, set_batches
from courtrecs.operators.components import connected_components
from courtrecs.session import shared_root
from courtrecs.tables import read_table

# At cosine 0.98 unit vectors are 0.2 apart; 12 projections with steps of 1.5 agree with
# probability 0.26, so that a pair misses all 36 tables once in 50,000 times; closer pairs far less often.
PROJECTIONS, STEP, TABLES = 12, 1.5, 36
BLOCK = 1024


def _cells(batches):
    """The cell of each vector in every table; the directions depend on the dimension alone."""
    for batch in batches:
        vectors = batch.column("vector")
        sizes = np.diff(vectors.offsets.to_numpy())
        flat = vectors.flatten().to_numpy(zero_copy_only=False)
        starts = np.r_[0, np.cumsum(sizes)]
        cells = np.zeros((len(batch), TABLES), np.int64)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            own = flat[starts[rows][:, None] + np.arange(size)].astype(np.float64)
            own /= np.linalg.norm(own, axis=1, keepdims=True)
            random = np.random.default_rng([7, int(size)])
            directions = random.normal(size=(size, TABLES * PROJECTIONS))
            steps = np.floor(own @ directions / STEP + random.random(TABLES * PROJECTIONS)).astype(np.int64)
            factors = random.integers(1, 1 << 62, PROJECTIONS, dtype=np.int64).astype(np.uint64) | np.uint64(1)
            grid = steps.reshape(len(rows), TABLES, PROJECTIONS).astype(np.uint64)
            cells[rows] = mix((grid * factors).sum(axis=2, dtype=np.uint64)).view(np.int64)
        packed = pa.array([c.tobytes() for c in cells], pa.binary())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * TABLES), pa.array(cells.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("id"), lists, packed], ["id", "cells", "packed"])


def _compare(cosine: float):
    """Links of each vector within one pair of blocks of a cell, and enough of them to keep groups together."""

    def run(batches):
        for table, cuts in sorted_runs(batches, "node"):
            ids, copies, turn = (table.column(c).to_numpy() for c in ("id", "copies", "turn"))
            first, second = table.column("first").to_numpy(zero_copy_only=False), table.column("second").to_numpy(zero_copy_only=False)
            vectors = table.column("vector").combine_chunks()
            out = []
            for i, j in zip(cuts[:-1], cuts[1:]):
                own = list_values(vectors.slice(i, j - i), np.float64)
                own = own / np.linalg.norm(own, axis=1, keepdims=True)
                cells = np.frombuffer(b"".join(table.column("packed").slice(i, j - i).to_pylist()), np.int64).reshape(j - i, -1)
                left, right = np.flatnonzero(first[i:j]), np.flatnonzero(second[i:j])
                near = own[left] @ own[right].T >= cosine
                near &= ids[i:j][left][:, None] != ids[i:j][right]
                a, b = np.nonzero(near)
                earlier = np.zeros(len(a), bool)
                for t in range(int(turn[i])):
                    earlier |= cells[left[a], t] == cells[right[b], t]
                a, b = a[~earlier], b[~earlier]
                if not len(a):
                    continue
                x, y = i + left[a], i + right[b]
                links = np.zeros((2, j - i), np.int64)
                np.add.at(links[0], x - i, copies[y])
                one_block = first[i] and second[i]
                if not one_block:
                    np.add.at(links[1], y - i, copies[x])
                links = links.sum(axis=0)
                group = np.arange(j - i)
                while True:  # the least member reached, for each
                    before = group.copy()
                    np.minimum.at(group, x - i, group[y - i])
                    np.minimum.at(group, y - i, group[x - i])
                    group = group[group]
                    if (group == before).all():
                        break
                some = np.flatnonzero(links)
                out.append((ids[i + some], links[some], ids[i + group[some]]))
            if out:
                columns = [pa.array(np.concatenate(c)) for c in zip(*out)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "links", "linked"])

    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link the rows of ``vectors(vec_id, embedding, label)`` with equal labels and a cosine of at least ``cosine``.

    Vectors that are null, empty, zero or hold a null or non-finite number link
    with nothing, nor do those with a null label or of another dimension. Returns for each row ``vec_id``,
    ``n_links`` (other rows linked directly), ``component_id`` (the smallest vec_id
    reachable, its own included) and ``kept`` (whether that is the row itself). A null
    vec_id links with nothing and is kept; rows that repeat a vec_id count as copies.
    """
    shared_root(vectors.sparkSession)
    set_batches(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), "label")
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "vector", lambda x: x != 0
    )
    usable = F.coalesce(usable & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    rows = rows.withColumn("same", F.when(usable, F.xxhash64("label", "vector"))).checkpoint()

    # Equal vectors are one with a number of copies.
    classes = rows.where("same is not null").groupBy("same", "label", "vector")
    classes = classes.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    cells = classes.select("id", "vector").mapInArrow(_cells, "id long, cells array<long>, packed binary")
    cells = cells.dropDuplicates(["id"]).checkpoint()
    members = classes.dropDuplicates(["id"]).join(cells.select("id", "packed"), "id")
    nodes = classes.select("id", "label").join(cells.select("id", F.posexplode("cells").alias("turn", "cell")), "id")
    nodes = nodes.select("id", "turn", F.xxhash64("label", "turn", "cell").alias("cell"))

    # A cell is compared by pairs of blocks, each a node of its own, so no task gets a large cell whole.
    sizes = nodes.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n"))
    sized = nodes.join(sizes.where("n > 1"), "cell").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    others = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda b: F.struct(F.least(b, F.col("block")).alias("a"), F.greatest(b, F.col("block")).alias("b")),
    )
    pairs = sized.withColumn("pair", F.explode(others)).select(
        "id",
        "turn",
        F.xxhash64("cell", "pair").alias("node"),
        (F.col("block") == F.col("pair.a")).alias("first"),
        (F.col("block") == F.col("pair.b")).alias("second"),
    )
    compared = (
        pairs.join(members.select("id", "copies", "vector", "packed"), "id")
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(_compare(cosine), "id long, links long, linked long")
        .checkpoint()
    )
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(compared.select(F.col("id").alias("a"), F.col("linked").alias("b")))
    found = classes.select("same", "id", "copies").join(links, "id", "left").join(groups, "id", "left")
    n_links = F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "id", "vec_id"))
    return (
        rows.select("vec_id", "same")
        .join(found, "same", "left")
        .select("vec_id", n_links.alias("n_links"), component.alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def near_vectors_job(spark, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
