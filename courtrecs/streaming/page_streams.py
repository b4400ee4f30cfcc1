"""Incremental page processing with Structured Streaming.

Landed page files are read as a file stream. Each micro-batch is reduced with
the same native steps as the batch jobs and appended to a log folder named by
its batch id (``<state>/<log>/batch=<id>``), overwriting that folder if the
batch is replayed. Together with the stream checkpoint this makes every
arrival count exactly once across stops and restarts:

* a batch that failed before its commit is re-run with the same id and
  rewrites the same folder;
* a committed batch is never re-read.

The current result is a reduction over the log (latest fetch per docket key,
or the union of distinct docket entries), so arrival order and repeated
arrivals do not change it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtrecs.functions.history import evicted_flag, parse_history
from courtrecs.operators import cleaning, merge, rollups
from courtrecs.plans import page_jobs, store_jobs
from courtrecs.session import new_run_dir, shared_root
from courtrecs.tables import read_table


def page_stream(spark: SparkSession, folder: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream of what lands in ``folder`` as ``<name>*.parquet``, be it files or folders of part files."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def _read_log(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _run(stream: DataFrame, handler, state_dir: str, stop_after: int | None = None) -> None:
    """Run the stream over everything available (or ``stop_after`` batches, to test restarts)."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{state_dir}/checkpoint")
    if stop_after is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    query = writer.trigger(processingTime="0 seconds").start()
    try:
        while query.lastProgress is None or query.lastProgress["batchId"] + 1 < stop_after:
            if query.exception() is not None:
                raise query.exception()
            query.awaitTermination(0.2)
            if not query.isActive:
                break
    finally:
        query.stop()


# ---------------------------------------------------------------- docket entries


def stream_docket_entries(spark: SparkSession, stream: DataFrame, state_dir: str, stop_after: int | None = None) -> None:
    """Append each batch's distinct docket entries to ``<state>/entries``; repeats go when it is read."""
    log = f"{state_dir}/entries"

    def handle(batch: DataFrame, batch_id: int) -> None:
        page_jobs.distinct_docket_of(batch).write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    _run(stream, handle, state_dir, stop_after)


def docket_entries(spark: SparkSession, state_dir: str) -> DataFrame:
    """Distinct docket entries of every committed batch."""
    log = _read_log(spark, f"{state_dir}/entries")
    if log is None:
        return spark.createDataFrame([], "case_number string, date date, room string")
    return log.select(*page_jobs.DOCKET_KEY).distinct()


def docket_stream_rows(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Distinct docket entries maintained from a stream of docket page files.

    Called again with the same ``state_dir``, it reads only what has landed since.
    """
    state = state_dir or new_run_dir(spark, "streams")
    schema = read_table(spark, tables_dir, "docket_pages").schema
    stream_docket_entries(spark, page_stream(spark, tables_dir, "docket_pages", schema), state)
    return docket_entries(spark, state)


# ---------------------------------------------------------------- case page upsert


def stream_case_fetches(spark: SparkSession, stream: DataFrame, state_dir: str, stop_after: int | None = None) -> None:
    """Append, per batch, the latest readable-or-not record of each docket key to ``<state>/fetches``."""
    log = f"{state_dir}/fetches"

    def handle(batch: DataFrame, batch_id: int) -> None:
        best = page_jobs.latest_fetch_per_key(page_jobs.without_private_data(page_jobs.case_records_all(batch)))
        best.select(*page_jobs.DOCKET_KEY, "_rec").write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    _run(stream, handle, state_dir, stop_after)


def chosen_fetches(spark: SparkSession, state_dir: str, fields: list[str] | None = None) -> DataFrame | None:
    """Latest fetch per docket key over all committed batches (ties: larger page_id), with all or only some fields of its record."""
    log = _read_log(spark, f"{state_dir}/fetches")
    if log is None:
        return None
    record = F.struct(*[F.col(f"_rec.{name}").alias(name) for name in fields]) if fields else F.col("_rec")
    return log.groupBy(*page_jobs.DOCKET_KEY).agg(
        F.max_by(record, F.struct(F.col("_rec.fetched_at"), F.col("_rec.page_id"))).alias("_rec")
    )


def upserted_store(spark: SparkSession, tables_dir: str, state_dir: str) -> tuple[DataFrame, DataFrame]:
    """(merged store, rejected docket keys) for the pages committed so far."""
    shared_root(spark)
    # Both results need the keys; the calendars are parsed once.
    keys = page_jobs.distinct_docket_of(page_jobs.docket_pages(spark, tables_dir)).checkpoint()
    chosen, reasons = chosen_fetches(spark, state_dir), chosen_fetches(spark, state_dir, ["page_id", "reject_reason"])
    if chosen is None:
        empty = page_jobs.case_records_all(page_jobs.case_pages(spark, tables_dir).limit(0))
        chosen = reasons = page_jobs.latest_fetch_per_key(empty)
    cases = page_jobs.cases_of(page_jobs.match_keys(keys, chosen))
    merged = merge.merge_batch(store_jobs.case_table_scan(spark, tables_dir), cases)
    return merged, page_jobs.rejects_of(page_jobs.match_keys(keys, reasons))


def case_pages_stream_upsert(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The stored cases upserted from a stream of case page files.

    Called again with the same ``state_dir``, it parses only the pages landed
    since. The docket keys without a readable page are written to its ``rejects``.
    """
    state = state_dir or new_run_dir(spark, "streams")
    schema = read_table(spark, tables_dir, "case_pages").schema
    stream_case_fetches(spark, page_stream(spark, tables_dir, "case_pages", schema), state)
    merged, rejects = upserted_store(spark, tables_dir, state)
    page_jobs.save_report(rejects, state, "rejects")
    return merged


def weekly_totals_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Weekly totals of the store kept current from a stream of case page files."""
    return rollups.weekly_totals(cleaning.fed_cases(case_pages_stream_upsert(spark, tables_dir, state_dir)))


# ---------------------------------------------------------------- eviction alerts


def stream_alerts(spark: SparkSession, stream: DataFrame, state_dir: str, stop_after: int | None = None) -> None:
    """Append an alert to ``<state>/alerts`` for each case whose first page with a standing writ is in the batch."""
    log = f"{state_dir}/alerts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = page_jobs.case_records_all(batch).where("reject_reason is null and type = 'FED'")
        standing = records.where(evicted_flag(parse_history(F.col("action_history"))))
        page = F.struct("page_id", "date", "room", "plaintiff", "defendant", "fetched_at")
        alerts = standing.groupBy("case_number").agg(F.min_by(page, "page_id").alias("page")).select("case_number", "page.*")
        earlier = _read_log(batch.sparkSession, log)
        if earlier is not None:
            # A batch that runs again does not see what it wrote the first time.
            alerts = alerts.join(earlier.where(F.col("batch") < batch_id).select("case_number"), "case_number", "left_anti").checkpoint()
        alerts.write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    shared_root(spark)
    _run(stream, handle, state_dir, stop_after)


def eviction_alerts_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """One alert for each eviction case, given when the first page that shows a standing writ lands.

    Called again with the same ``state_dir``, it reads only what has landed since. Alerts are never repeated or withdrawn.
    """
    state = state_dir or new_run_dir(spark, "streams")
    schema = read_table(spark, tables_dir, "case_pages").schema
    stream_alerts(spark, page_stream(spark, tables_dir, "case_pages", schema), state)
    return spark.read.parquet(f"{state}/alerts").drop("batch")
