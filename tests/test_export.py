"""JSON payload chunking and global numbering."""

import json

from pyspark.sql import functions as F

from courtrecs.operators.export import json_payloads
from courtrecs.operators.numbering import global_row_number


def _sizes(spark, n, buckets=1):
    df = spark.range(n).select(F.format_string("L%03d", (F.col("id") % 7)).alias("loc"), F.format_string("C%05d", "id").alias("case_number"))
    out = json_payloads(df, ["loc", "case_number"], "case_number", buckets).orderBy("bucket", "payload_no").collect()
    return out


def test_payload_sizes(spark):
    assert [r.n_records for r in _sizes(spark, 0)] == []
    assert [r.n_records for r in _sizes(spark, 10)] == [10]
    out = _sizes(spark, 23)
    assert [r.n_records for r in out] == [10, 10, 3]
    records = [rec["fields"] for r in out for rec in json.loads(r.payload)["records"]]
    assert records == sorted(records, key=lambda f: (f["loc"], f["case_number"]))
    assert len({(f["loc"], f["case_number"]) for f in records}) == 23


def test_buckets_hold_every_row_once(spark):
    out = _sizes(spark, 95, buckets=4)
    seen = [rec["fields"]["case_number"] for r in out for rec in json.loads(r.payload)["records"]]
    assert sorted(seen) == [f"C{i:05d}" for i in range(95)]
    last = {}
    for r in out:
        last[r.bucket] = r
    assert all(r.n_records == 10 for r in out if last[r.bucket] is not r)


def test_null_fields_are_kept(spark):
    df = spark.createDataFrame([("a", None)], "loc string, case_number string")
    payload = json.loads(json_payloads(df, ["loc"], "loc", 1).first().payload)
    assert payload == {"records": [{"fields": {"loc": "a", "case_number": None}}]}


def test_global_row_number_is_contiguous(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(5)
    rows = global_row_number(df, [F.col("k")], "rn").collect()
    assert sorted((r.rn, r.k) for r in rows) == [(i + 1, i) for i in range(1000)]
