"""Connected components against a plain search over graphs made up for the test."""

import random

import pytest

from courtrecs.operators import components


def plain(edges):
    around = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            around.setdefault(a, set()).add(b)
            around.setdefault(b, set()).add(a)
    found = {}
    for node in sorted(around):
        waiting = [] if node in found else [node]
        while waiting:
            at = waiting.pop()
            if at not in found:
                found[at] = node
                waiting.extend(around[at])
    return found


def check(spark, edges, kind, parts=6):
    df = spark.createDataFrame(edges, f"a {kind}, b {kind}").repartition(parts)
    rows = components.connected_components(df).collect()
    assert len(rows) == len({r.id for r in rows})
    assert {r.id: r.component for r in rows} == plain(edges)


@pytest.fixture(params=[components.EDGES_HELD, 30], ids=["one task holds all", "many passes"])
def held(request, monkeypatch):
    monkeypatch.setattr(components, "EDGES_HELD", request.param)


def test_random_graphs(spark, held):
    pick = random.Random(3)
    check(spark, [(pick.randrange(400), pick.randrange(400)) for _ in range(250)], "long")
    check(spark, [(f"é{pick.randrange(90)}", f"n{pick.randrange(90)}") for _ in range(70)] + [(None, "n1"), ("x", "x")], "string")


def test_chains_hubs_and_dense_groups(spark, held):
    order = list(range(300))
    random.Random(5).shuffle(order)
    chain = list(zip(order[:-1], order[1:]))
    hub = [(1000, 1001 + i) for i in range(400)]
    dense = [(2000 + i, 2000 + j) for i in range(40) for j in range(i)]
    check(spark, chain + hub + dense, "long", 12)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_forests_are_reduced_while_edges_come(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_HELD", 10)
    check(spark, [(i, i + 7) for i in range(100)], "long", 1)
