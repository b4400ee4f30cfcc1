import re
from collections import defaultdict

import pytest

from courtrecs.llm.mixing import mix_sources
from courtrecs.tables import read_table


def expected_targets(sizes):
    """Share by weight, cut at twice the size, and share the excess again until none is above."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, cut = 1.5 * sum(sizes.values()), set()
    while True:
        left, free = total - sum(2 * sizes[s] for s in cut), [s for s in order if s not in cut]
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if share[s] > 2 * sizes[s] * (1 + 1e-12)}
        if not above:
            return share | {s: 2 * sizes[s] for s in cut}
        cut |= above


def check(docs, rows):
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, _, t in rows}
    by_source = defaultdict(int)
    for i, s, _ in rows:
        by_source[s] += size[i]
    targets, source = expected_targets(dict(by_source)), {i: s for i, s, _ in rows}
    out = mix_sources(docs).collect()
    assert sorted(r.doc_id for r in out) == sorted(size)
    taken, largest = defaultdict(int), defaultdict(int)
    for r in out:
        s = source[r.doc_id]
        assert (r.size, r.source_size) == (size[r.doc_id], by_source[s])
        assert r.target == pytest.approx(targets[s]) and r.taken <= 2 * r.size
        taken[s] += r.taken
        largest[s] = max(largest[s], r.size)
        # Complete epochs come first.
        assert not r.size or r.taken // r.size - int(r.target // r.source_size) in (0, 1)
    for s in targets:
        assert abs(taken[s] - targets[s]) <= largest[s] / 2 + 1
    return out


def test_documents_meet_their_targets(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    rows = [(r.doc_id, r.source, r.text) for r in docs.select("doc_id", "source", "text").collect()]
    assert sorted(check(docs, rows)) == sorted(mix_sources(docs.repartition(7)).collect())


def test_odd_sources(spark):
    rows = [(i, "big", "a b c " * (i % 9)) for i in range(900)]
    rows += [(1000 + i, s, "word " * 40) for i, s in enumerate([None, None, "", "é", "z", "z", "Z"])]
    rows += [(2000, "empty", None), (2001, "empty", ""), (2002, "one long", "w " * 100_000)]
    check(spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 as size"), rows)


def test_no_rows_and_no_words(spark):
    schema = "doc_id long, source string, text string"
    assert mix_sources(spark.createDataFrame([], schema)).collect() == []
    out = mix_sources(spark.createDataFrame([(None, None, None), (1, "a", " ")], schema)).collect()
    assert sorted((r.doc_id or 0, r.size, r.target, r.taken) for r in out) == [(0, 0, 0.0, 0), (1, 0, 0.0, 0)]
