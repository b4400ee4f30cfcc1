import math

import numpy as np
import pytest

from courtrecs.llm import near_vectors as module
from courtrecs.llm.near_vectors import near_vectors
from courtrecs.tables import read_table


def brute_force(rows):
    """Compare every vector with every other of its label."""
    fine = lambda v: v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    usable = [(i, np.array(v, float), l) for i, v, l in rows if fine(v) and l is not None]
    links, root = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, v, l) in enumerate(usable):
        for j, w, m in usable[:k]:
            if l == m and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                links[i] += 1
                links[j] += 1
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (links[i], find(i), find(i) == i) for i in links}


def got(df):
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in df.collect()}


def test_embeddings_equal_brute_force(spark, sf001):
    table = read_table(spark, sf001, "embeddings")
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    assert got(near_vectors(table)) == brute_force(rows)


@pytest.mark.parametrize("block", [1024, 16])
def test_made_up_groups_equal_brute_force(spark, monkeypatch, block):
    """Copies, a dense group larger than a block, chains, and vectors that link with nothing."""
    monkeypatch.setattr(module, "BLOCK", block)
    rnd = np.random.default_rng(0)
    base = rnd.normal(size=24)
    vectors = [base + rnd.normal(size=24) * 0.08 for _ in range(90)] + [base * s for s in (1, 1, 1, 2, 0.5, -1)]
    step = rnd.normal(size=24)
    vectors += [np.cos(t / 8) * base / np.linalg.norm(base) + np.sin(t / 8) * step / np.linalg.norm(step) for t in range(20)]
    rows = [(v.tolist(), k % 7 // 6) for k, v in enumerate(vectors)] + [(rnd.normal(size=24).tolist(), 0) for _ in range(80)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [math.nan] * 24, [math.inf] + [1.0] * 23, base[:23].tolist()]
    rows += [(v, 0) for v in odd] + [(base.tolist(), None)] * 2
    rows = [(5 * k + 1, v, l) for k, (v, l) in enumerate(rows)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as id")
    assert got(near_vectors(table)) == brute_force(rows)


def test_no_rows_and_null_ids(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert near_vectors(spark.createDataFrame([], schema)).collect() == []
    out = near_vectors(spark.createDataFrame([(None, [1.0], 1), (3, [1.0], 1), (3, [1.0], 1)], schema)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in out) == [(0, 0, None, True), (3, 1, 3, True), (3, 1, 3, True)]
