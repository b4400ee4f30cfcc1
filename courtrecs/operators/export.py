"""Rows as JSON payloads for a bulk-insert service, at most ten records each.

Rows go to a bucket by a hash of a key column and are numbered within their
bucket in a given order without a single-partition window (see
:mod:`courtrecs.operators.numbering`); consecutive runs of ``chunk`` rows form
one payload. A payload is ``{"records":[{"fields":{...}}, ...]}`` with every
column present, nulls as JSON null and dates as YYYY-MM-DD.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtrecs.operators.numbering import global_row_number


def json_payloads(df: DataFrame, order: list[str], bucket_key: str, buckets: int = 1, chunk: int = 10) -> DataFrame:
    """(bucket, payload_no, n_records, payload) rows; no input gives no payload."""
    record = F.to_json(
        F.struct(F.struct(*[F.col(c) for c in df.columns]).alias("fields")),
        {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"},
    )
    bucket = F.pmod(F.hash(F.col(bucket_key)), F.lit(buckets)).cast("int") if buckets > 1 else F.lit(0)
    rows = df.select(bucket.alias("bucket"), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], record.alias("_json"))
    numbered = global_row_number(rows, [F.col("bucket")] + [F.col(f"_o{i}") for i in range(len(order))], "_rn")
    first = numbered.groupBy("bucket").agg(F.min("_rn").alias("_first"))
    # One row per bucket: bounded by the bucket count, so broadcasting it is safe.
    within = numbered.join(F.broadcast(first), "bucket").withColumn("_i", F.col("_rn") - F.col("_first"))
    chunks = within.groupBy("bucket", F.floor(F.col("_i") / chunk).cast("bigint").alias("payload_no")).agg(
        F.array_sort(F.collect_list(F.struct("_i", "_json"))).alias("_recs")
    )
    payload = F.concat(F.lit('{"records":['), F.array_join(F.transform("_recs", lambda r: r["_json"]), ","), F.lit("]}"))
    return chunks.select("bucket", "payload_no", F.size("_recs").cast("int").alias("n_records"), payload.alias("payload"))
