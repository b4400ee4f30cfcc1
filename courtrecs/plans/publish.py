"""Publishing: merge a batch into the store and write all_cases, weekly_totals and
monthly_totals together as one new snapshot.

A publish is identified by a ``batch_id``. Its snapshot marker records the
batch id, the snapshot it was built on and the export it started from, so:

* a run that stops before its marker leaves an incomplete snapshot that is
  never read and never current;
* a batch that the current snapshot already holds is not merged twice (which
  would double its hearing counts), whatever was published since;
* rerunning an interrupted batch starts again from the last complete snapshot;
* an export that has changed since, for example by new notes, takes the place
  of the published store, and the batch is merged into it.

The totals are computed from the all_cases just written, never from the
previous store, and the input store is never overwritten in place.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtrecs.operators import cleaning, merge, rollups
from courtrecs.sources import store


class Mark(NamedTuple):
    """What the marker of a complete snapshot says."""

    snapshot: str
    batch: str = ""
    base: str = ""
    export: str = ""


def _marks(spark: SparkSession, root: str) -> list[Mark]:
    """Every complete snapshot, oldest first."""
    try:
        marks = spark.read.text(f"{root.rstrip('/')}/snapshots/*/{store.MARKER}")
    except AnalysisException:
        return []
    return sorted(Mark(*r.value.split("\t")) for r in marks.distinct().collect())


def _newest(spark: SparkSession, root: str, name: str) -> tuple[Mark | None, DataFrame | None]:
    """The newest complete snapshot that has the table, and the table."""
    for mark in reversed(_marks(spark, root)):
        try:
            return mark, spark.read.parquet(f"{store.snapshot_dir(root, mark.snapshot)}/{name}")
        except AnalysisException:
            continue
    return None, None


def published_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest weekly_totals, monthly_totals or all_cases of a complete snapshot, if any."""
    return _newest(spark, root, name)[1]


def _holds(marks: list[Mark], mark: Mark, batch_id: str) -> bool:
    """Whether the snapshot, or one that it was built on, published the batch."""
    by_id = {m.snapshot: m for m in marks}
    while mark is not None and mark.batch != batch_id:
        mark = by_id.get(mark.base)
    return mark is not None


def batch_name(job: str, *inputs: DataFrame) -> str:
    """A batch id that changes with what the job reads: each input gives the keys of its rows, whose repeats do not count."""
    parts = [job]
    for keys in inputs:
        found = keys.distinct().agg(F.count("*"), F.sum(F.xxhash64(*keys.columns).cast("decimal(38,0)"))).first()
        parts.append(f"{found[0]}:{found[1] or 0}")
    return ":".join(parts)


def publish_batch(
    spark: SparkSession,
    root: str,
    batch: DataFrame | None,
    batch_id: str,
    initial_store: DataFrame,
    tiebreak: list[str] | None = None,
) -> DataFrame:
    """Merge ``batch`` into the current store under ``root`` and publish all three tables.

    ``initial_store`` (a typed case table) is the store when ``root`` has no
    complete snapshot yet, or when it has changed since the last one. Returns
    the current all_cases, in (date, case_number) order.
    """
    export = batch_name("export", initial_store)
    mark, base = _newest(spark, root, "all_cases")
    if mark and mark.export in ("", export):
        if _holds(_marks(spark, root), mark, batch_id):
            return in_order(base)
    else:
        mark, base = None, initial_store
    merged = merge.merge_batch(base, batch, tiebreak=tiebreak)
    return publish_cases(spark, root, merged, batch_id, mark.snapshot if mark else "", export)


def publish_cases(spark: SparkSession, root: str, cases: DataFrame, batch_id: str, base: str = "", export: str = "") -> DataFrame:
    """Write a case table and its totals as a new snapshot, and make it current."""
    snapshot_id = store.new_snapshot_id()
    target = store.snapshot_dir(root, snapshot_id)
    in_order(cases).write.mode("overwrite").parquet(f"{target}/all_cases")
    published = spark.read.parquet(f"{target}/all_cases")
    fed = cleaning.fed_cases(published)
    rollups.weekly_totals(fed).write.mode("overwrite").parquet(f"{target}/weekly_totals")
    rollups.monthly_totals(fed).write.mode("overwrite").parquet(f"{target}/monthly_totals")
    marker = spark.createDataFrame([("\t".join(Mark(snapshot_id, batch_id, base, export)),)], "value string")
    marker.coalesce(1).write.mode("overwrite").text(f"{target}/{store.MARKER}")
    return in_order(published)


def in_order(cases: DataFrame) -> DataFrame:
    return cases.orderBy(F.col("date").asc_nulls_first(), F.col("case_number").asc())
