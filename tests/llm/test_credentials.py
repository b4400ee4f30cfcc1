"""Credentials against plain regular expressions. All secrets in these texts are made up for the tests."""

import hashlib
import re

from courtrecs.llm.credentials import SCOPE, find_credentials, find_credentials_job
from courtrecs.tables import read_table

BASE = [
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]
ID, OPAQUE = "AKIA" + "Q7" * 8, "xY3" * 9
ODD = [
    None, "", " ", "token=", "token: short", 'Password : "abcdefgh"', "token=secret: abcdefghij", "secret: secret: abcdefghij",
    f"é🙂 {ID}{ID} AKIAQ {'0a' * 16}x{'f' * 31} {'c' * 33}", f"API_KEY={'ab' * 20}", "apikey='12345678' PASSWD=12345678",
    "token=abcdefgh " * 2000, "x" * 200_000, "AKIA" * 3, f"token = {'a1' * 16}{'é'}{'b' * 40}",
]


def base_spans(text):
    found = []
    for rank, (kind, pattern, group, least) in enumerate(BASE):
        found += [(m.start(), rank, m.end(), kind) for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def test_strong_kinds_equal_plain_patterns(spark, sf001, tmp_path):
    rows = [(r.doc_id, r.text) for r in read_table(spark, sf001, "documents").select("doc_id", "text").collect()]
    rows += [(-1 - i, t) for i, t in enumerate(ODD)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in find_credentials_job(spark, str(tmp_path)).collect()}
    for doc_id, text in rows:
        base, row = base_spans(text), found[doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s.startswith(k) for s in base) for k in ("assign", "access", "hex")]
        spans = [s for s in row.spans.split(",") if s]
        assert [s for s in spans if s.split(":")[0] in ("assign", "access", "hex")] == base
    assert len(found) == len(rows)


def kinds(spark, text):
    row = find_credentials(spark.createDataFrame([(text, 1)], "text string, credentials int").drop("credentials")).first()
    assert all(text[s.start : s.end].strip() == text[s.start : s.end] for s in row.credentials)
    return [(s.kind, text[s.start : s.end]) for s in row.credentials]


def test_weak_parts_need_a_complement(spark):
    assert kinds(spark, f"just {OPAQUE} alone, see https://host.example/a") == [("value", OPAQUE), ("endpoint", "https://host.example/a")]
    assert kinds(spark, f"just {OPAQUE} alone") == []
    assert kinds(spark, "see https://host.example/a and https://host.example/b") == []
    assert kinds(spark, f"{ID} {OPAQUE}") == [("access", ID), ("value", OPAQUE)]
    assert kinds(spark, f"{ID} {'far ' * SCOPE}{OPAQUE}") == [("access", ID)]
    assert kinds(spark, "user: ann.lee, password: abcdefgh1") == [("login", "user: ann.lee"), ("assign", "password: abcdefgh1")]
    # A strong part is not reported again as a weak one.
    assert kinds(spark, f"{ID} token={OPAQUE}") == [("access", ID), ("assign", f"token={OPAQUE}")]


def test_many_parts_in_one_text(spark):
    text = " ".join([ID, OPAQUE] * 3000)
    assert [k for k, _ in kinds(spark, text)] == ["access", "value"] * 3000

