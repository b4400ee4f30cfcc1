"""End-to-end publishing jobs: pages -> cases -> merged store -> published tables.

``date_range_publish`` is the entry point for a hearing-date range: it reads
only the landed pages of that range (the filter reaches the Parquet scan),
turns them into FED case rows, writes the per-hearing CSV backups and the
reject report, and publishes all_cases with weekly and monthly totals as one
new snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtrecs import schemas
from courtrecs.plans import page_jobs, publish, store_jobs
from courtrecs.session import new_run_dir
from courtrecs.sources import backups, store


def _pages_batch(spark: SparkSession, tables_dir: str, job: str = "pages", where=None) -> str:
    """The batch id of the landed pages, or of those in a range."""
    tables = (page_jobs.docket_pages(spark, tables_dir, where), page_jobs.case_pages(spark, tables_dir, where))
    return publish.batch_name(job, *(t.select("page_id") for t in tables))


def publish_tables(spark: SparkSession, tables_dir: str, publish_root: str | None = None) -> DataFrame:
    """Merge the cases of all landed pages into the stored table and publish a snapshot."""
    root = publish_root or new_run_dir(spark, "publish")
    batch = page_jobs.page_cases(spark, tables_dir)
    batch_id = _pages_batch(spark, tables_dir)
    return publish.publish_batch(spark, root, batch, batch_id, store_jobs.case_table_scan(spark, tables_dir))


def publish_restart(spark: SparkSession, tables_dir: str, publish_root: str | None = None) -> DataFrame:
    """Publish, or resume an interrupted publish, so the result equals one uninterrupted run.

    Running the same batch again against the same root returns the snapshot
    already published for it; an incomplete snapshot left by a stopped run is
    ignored and the batch is merged into the last complete one.
    """
    root = publish_root or new_run_dir(spark, "publish")
    batch = page_jobs.page_cases(spark, tables_dir)
    initial = store_jobs.case_table_scan(spark, tables_dir)
    batch_id = _pages_batch(spark, tables_dir)
    publish.publish_batch(spark, root, batch, batch_id, initial)
    return publish.publish_batch(spark, root, batch, batch_id, initial)


def date_range_publish_run(
    spark: SparkSession,
    tables_dir: str,
    first_date: str,
    last_date: str,
    out_root: str,
    rooms: list[str] = schemas.ROOMS,
) -> dict[str, DataFrame]:
    """Publish the pages of [first_date, last_date] under ``out_root``.

    Writes ``backups/`` (CSV per hearing date and room), ``rejects/`` and
    ``missing_dockets/`` next to the snapshots. Returns the published tables and
    both reports.
    """
    in_range = page_jobs.in_range(first_date, last_date, rooms)
    dockets = page_jobs.docket_pages(spark, tables_dir, in_range)
    pages = page_jobs.case_pages(spark, tables_dir, in_range)
    cases, rejects = page_jobs.save_cases(dockets, pages, out_root)
    grid = page_jobs.docket_grid(spark, first_date, last_date, rooms)
    missing = grid.join(dockets.select("date", "room"), ["date", "room"], "left_anti")
    missing = page_jobs.save_report(missing, out_root, "missing_dockets")
    batch_id = _pages_batch(spark, tables_dir, f"pages:{first_date}:{last_date}:{','.join(rooms)}", in_range)
    all_cases = publish.publish_batch(spark, out_root, cases, batch_id, store_jobs.case_table_scan(spark, tables_dir))
    return {
        "all_cases": all_cases,
        "weekly_totals": publish.published_table(spark, out_root, "weekly_totals"),
        "monthly_totals": publish.published_table(spark, out_root, "monthly_totals"),
        "rejects": rejects,
        "missing_dockets": missing,
    }


def date_range_publish(
    spark: SparkSession, tables_dir: str, first_date: str = "2020-09-01", last_date: str = "2020-12-31"
) -> DataFrame:
    out_root = new_run_dir(spark, "date_range_publish")
    return date_range_publish_run(spark, tables_dir, first_date, last_date, out_root)["all_cases"]


def csv_backup_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the page cases as CSV backups per (date, room) and read them back typed."""
    out_dir = out_dir or new_run_dir(spark, "backups")
    backups.write_case_backups(page_jobs.page_cases(spark, tables_dir), out_dir)
    return backups.read_case_backups(spark, out_dir)


def table_overwrite_sink(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the one-row-per-case table as a new snapshot, then read the current one back."""
    root = root or new_run_dir(spark, "tables")
    store.write_snapshot(spark, root, {"all_cases": store_jobs.latest_per_case(spark, tables_dir)})
    return store.read_snapshot_table(spark, root, "all_cases")


def merge_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table upserted with the cases of all landed pages."""
    from courtrecs.operators import merge

    return merge.merge_batch(store_jobs.case_table_scan(spark, tables_dir), page_jobs.page_cases(spark, tables_dir))


def carry_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_batch(spark, tables_dir).select("case_number", *schemas.STORE_NOTES_COLUMNS)


def refresh_num_hearings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_batch(spark, tables_dir).select("case_number", "date", "num_hearings")
