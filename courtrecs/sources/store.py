"""The stored one-row-per-case table: restoring an all-text export, and writing
new table versions as immutable snapshots that become current atomically.

Snapshot layout under a root folder::

    <root>/snapshots/<snapshot id>/<table>/      Parquet, one folder per table
    <root>/snapshots/<snapshot id>/complete/     marker written after all tables

Snapshot ids sort in creation order. The current snapshot is the newest one
that has its marker, so a run that stops part-way never becomes current and
never changes what readers see.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtrecs import schemas
from courtrecs.functions.dates import parse_flag, parse_int_text, store_date
from courtrecs.operators.cleaning import lowercase_headers, q

MARKER = "complete"


def restore_types(raw: DataFrame) -> DataFrame:
    """Lower-case the names of an all-text case export and restore column types.

    Dates are read as yyyy-MM-dd or M/d/yyyy; year, month and week as integer
    text with an optional '.0'; flags as true/false in any case; num_hearings as
    integer text. Unreadable cells become null. Every other column keeps its text
    exactly ('' stays ''). Case columns come first, then the rest in stored order.
    """
    df = lowercase_headers(raw)
    converters = {
        "date": store_date,
        "scraped_on": store_date,
        "year": lambda c: parse_int_text(c, True, "int"),
        "month": lambda c: parse_int_text(c, True, "int"),
        "week": lambda c: parse_int_text(c, True, "int"),
        "writ_of_restitution": parse_flag,
        "evicted_flag": parse_flag,
        "num_hearings": lambda c: parse_int_text(c, False, "bigint"),
    }
    cols = []
    for name in schemas.CASE_COLUMNS:
        if name in df.columns:
            conv = converters.get(name)
            src = q(name).cast("string")
            cols.append((conv(src) if conv else src).alias(name))
        else:
            cols.append(F.lit(None).cast(schemas.column_type(name)).alias(name))
    cols += [q(c).cast("string").alias(c) for c in df.columns if c not in schemas.CASE_COLUMNS]
    return df.select(*cols)


def new_snapshot_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:12]}"


def snapshot_dir(root: str, snapshot_id: str) -> str:
    return f"{root.rstrip('/')}/snapshots/{snapshot_id}"


def write_snapshot(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame],
    snapshot_id: str | None = None,
) -> str:
    """Write every table into one new snapshot folder, then mark it complete.

    Existing snapshots, including the one the inputs were read from, are never
    touched. Returns the snapshot id.
    """
    snapshot_id = snapshot_id or new_snapshot_id()
    base = snapshot_dir(root, snapshot_id)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{base}/{name}")
    spark.createDataFrame([(snapshot_id,)], "snapshot string").coalesce(1).write.mode("overwrite").text(f"{base}/{MARKER}")
    return snapshot_id


def complete_snapshots(spark: SparkSession, root: str) -> list[str]:
    """Ids of the snapshots whose marker exists, oldest first (a handful of rows)."""
    try:
        marks = spark.read.text(f"{root.rstrip('/')}/snapshots/*/{MARKER}")
    except AnalysisException:
        return []
    return sorted(r.value.split("\t")[0] for r in marks.distinct().collect())


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    done = complete_snapshots(spark, root)
    return done[-1] if done else None


def read_snapshot_table(spark: SparkSession, root: str, name: str, snapshot_id: str | None = None) -> DataFrame | None:
    """A table of the given (default: current) snapshot, or None when there is none."""
    snapshot_id = snapshot_id or current_snapshot(spark, root)
    if snapshot_id is None:
        return None
    return spark.read.parquet(f"{snapshot_dir(root, snapshot_id)}/{name}")
