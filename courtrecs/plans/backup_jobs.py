"""Jobs over landed CSV backups: scanning, aligning by name, and replaying them
into the case store.

All files are replayed in one pass (one union, one merge) rather than folded
one file at a time; the merge order ranks later file names and record numbers
higher, so the result does not depend on the order files are listed in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtrecs import schemas
from courtrecs.functions.dates import parse_flag, parse_int_text, store_date
from courtrecs.functions.history import evicted_flag, parse_history, writ_flag
from courtrecs.operators import cleaning, enrich, merge
from courtrecs.plans import publish
from courtrecs.session import new_run_dir
from courtrecs.sources import backups
from courtrecs.sources.store import restore_types
from courtrecs.tables import read_table

# Backup columns that are neither core nor derived and travel with their record.
BACKUP_NOTE_COLUMNS = ["notes", "outreach_status"]


def backup_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "backup_records")


def csv_backup_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data record mapped onto its own file's header."""
    return backups.scan_backups(backup_records(spark, tables_dir)).select("file_name", "record_no", "fields")


def lowercase_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's lower-cased header and whether two names collide."""
    heads = backups.file_headers(backups.distinct_records(backup_records(spark, tables_dir)))
    lowered = F.transform("header", F.lower)
    return heads.select(
        "file_name",
        lowered.alias("columns"),
        (F.size(F.array_distinct(lowered)) < F.size(lowered)).alias("collision"),
    )


def union_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    scanned = backups.scan_backups(backup_records(spark, tables_dir), lower_names=True)
    return backups.union_by_name(scanned)


def fill_blanks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.fill_blanks(union_by_name(spark, tables_dir))


def rederive_keep_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FED records with flags recomputed from their own history; notes stay on the record."""
    recs = union_by_name(spark, tables_dir)
    kept = cleaning.fed_cases(recs.where(F.col("case_number") != "")).withColumn("_e", parse_history(F.col("action_history")))
    return kept.select(
        "file_name",
        "record_no",
        "case_number",
        writ_flag(F.col("_e")).alias("writ_of_restitution"),
        evicted_flag(F.col("_e")).alias("evicted_flag"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in BACKUP_NOTE_COLUMNS],
    )


def _typed_core(recs: DataFrame) -> DataFrame:
    return recs.withColumns({"date": store_date(F.col("date")), "scraped_on": store_date(F.col("scraped_on"))})


def replay_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All kept backup records as one typed batch.

    Files with all six derived columns keep their values; the others get them
    computed, with num_hearings counting that file's rows sharing case_number and date.
    """
    scanned = backups.scan_backups(backup_records(spark, tables_dir), lower_names=True)
    has_all = F.lit(True)
    for c in schemas.DERIVED_COLUMNS:
        has_all = has_all & F.array_contains(F.col("header"), c)
    recs = scanned.select("file_name", "record_no", has_all.alias("_has_derived"), "fields")
    recs = recs.select("file_name", "record_no", "_has_derived", *[F.col("fields")[c].alias(c) for c in backups.UNION_COLUMNS])
    kept = cleaning.fed_cases(recs.where(F.col("case_number").isNotNull() & (F.col("case_number") != ""))).drop(
        "party_disposition"
    )
    typed = _typed_core(kept)
    year, month, week = F.year("date"), F.month("date"), F.weekofyear("date")
    typed = typed.withColumn("_e", parse_history(F.col("action_history")))
    counted = enrich.attach_num_hearings(
        typed.withColumn("_n_stored", parse_int_text(F.col("num_hearings"), False, "bigint")), ("file_name", "case_number", "date")
    ).withColumnRenamed("num_hearings", "_n_file")
    keep = F.col("_has_derived")
    out = counted.select(
        *[c for c in schemas.CORE_COLUMNS],
        F.when(keep, parse_int_text(F.col("year"), True, "int")).otherwise(year).alias("year"),
        F.when(keep, parse_int_text(F.col("month"), True, "int")).otherwise(month).alias("month"),
        F.when(keep, parse_int_text(F.col("week"), True, "int")).otherwise(week).alias("week"),
        F.when(keep, parse_flag(F.col("writ_of_restitution"))).otherwise(writ_flag(F.col("_e"))).alias("writ_of_restitution"),
        F.when(keep, parse_flag(F.col("evicted_flag"))).otherwise(evicted_flag(F.col("_e"))).alias("evicted_flag"),
        F.when(keep, F.col("_n_stored")).otherwise(F.col("_n_file")).alias("num_hearings"),
        *BACKUP_NOTE_COLUMNS,
        "file_name",
        "record_no",
    )
    return out


def rederive_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All kept records with blanks filled and derived columns always recomputed.

    An empty field, or one that a short record lacks, is ''. A column that the file itself
    lacks stays null, so it never blanks stored values. num_hearings counts, over all kept records, those sharing case_number and
    date; notes columns stay on the record they came from.
    """
    scanned = backups.scan_backups(backup_records(spark, tables_dir), lower_names=True)
    filled = [F.coalesce(F.col("fields")[c], F.when(F.array_contains("header", c), F.lit(""))).alias(c) for c in backups.UNION_COLUMNS]
    recs = scanned.select("file_name", "record_no", *filled)
    kept = cleaning.fed_cases(recs.where(F.col("case_number") != "")).drop("party_disposition")
    typed = _typed_core(kept).where(F.col("date").isNotNull())
    core = typed.select(*schemas.CORE_COLUMNS, *BACKUP_NOTE_COLUMNS, "file_name", "record_no")
    return enrich.enrich_cases(core)


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restore_types(read_table(spark, tables_dir, "stored_cases"))


def _backups_batch(spark: SparkSession, tables_dir: str, job: str) -> str:
    """The batch id of a replay of the landed backup records."""
    return publish.batch_name(job, read_table(spark, tables_dir, "backup_records").select("file_name", "record_no"))


def replay_backups(spark: SparkSession, tables_dir: str, publish_root: str | None = None) -> DataFrame:
    """Replay every backup into the store in one merge, and publish the result."""
    root = publish_root or new_run_dir(spark, "publish")
    return publish.publish_batch(
        spark, root, replay_batch(spark, tables_dir), _backups_batch(spark, tables_dir, "replay_backups"), _store(spark, tables_dir), ["file_name", "record_no"]
    ).drop("file_name", "record_no")


def replay_rederive(spark: SparkSession, tables_dir: str, publish_root: str | None = None) -> DataFrame:
    """Replay backups with blanks filled and derived columns recomputed, and publish."""
    root = publish_root or new_run_dir(spark, "publish")
    return publish.publish_batch(
        spark, root, rederive_batch(spark, tables_dir), _backups_batch(spark, tables_dir, "replay_rederive"), _store(spark, tables_dir), ["file_name", "record_no"]
    ).drop("file_name", "record_no")


# ---------------------------------------------------------------- one file at a time

_SEQ_VALUE_COLUMNS = [c for c in schemas.CASE_COLUMNS if c not in ("case_number", "num_hearings")] + [
    "notes",
    "outreach_status",
    "volunteer",
]


def replay_backups_sequential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store left after merging each backup file in turn, in file-name order.

    A merged row carries the newest row's date into later comparisons, so the
    steps cannot be one global merge. Rows are first reduced per case and file,
    partially before each shuffle; what is left of a case is one row per file
    that holds it, which an array fold merges in order. The stored rows are
    merged together with the first file. Files without kept rows are steps too:
    they recount a case as its one row.
    """
    names = backup_records(spark, tables_dir).agg(F.min("file_name"), F.max("file_name")).first()
    first_file, last_file = (F.lit(n).cast("string") for n in names)
    stored = cleaning.valid_case_keys(_store(spark, tables_dir)).withColumn(merge.SIDE, F.lit(0))
    batch = cleaning.valid_case_keys(replay_batch(spark, tables_dir)).withColumn(merge.SIDE, F.lit(1))
    rows = stored.unionByName(batch, allowMissingColumns=True)

    columns = [c for c in _SEQ_VALUE_COLUMNS if c != "date"]
    order = [F.col(c) for c in ("date", "scraped_on", merge.SIDE, "record_no")]
    step = F.when(F.col("file_name") > first_file, F.col("file_name")).alias("step")
    per_date = rows.groupBy("case_number", step, "date").agg(
        *[F.max(merge.ordered_value(F.col(c), order)).alias(c) for c in columns], F.count("*").alias("n")
    )
    per_file = per_date.groupBy("case_number", "step").agg(
        *[F.max(c).alias(c) for c in columns], F.max_by("n", "date").alias("n"), F.max("date").alias("date")
    )
    steps = per_file.groupBy("case_number").agg(
        F.sort_array(F.collect_list(F.struct("step", "date", "n", *columns))).alias("steps")
    )

    def state(step, date, n, values):
        return F.struct(step.alias("step"), date.alias("date"), n.alias("n"), *[v.alias(c) for c, v in values.items()])

    def merged(old, new):
        def value(c):
            # The state is one stored row: at an equal date and scrape day the file's row comes later.
            later = F.struct(old["date"], old["scraped_on"]) > F.struct(new[c]["o0"], new[c]["o1"])
            return F.when(new[c].isNull() | (old[c].isNotNull() & later), old[c]).otherwise(new[c]["v"])

        date = F.greatest(old["date"], new["date"])
        n = (old["date"] == date).cast("bigint") + F.when(new["date"] == date, new["n"]).otherwise(F.lit(0))
        return state(new["step"], date, n, {c: value(c) for c in columns})

    begin = F.col("steps")[0]
    begin = state(begin["step"], begin["date"], begin["n"], {c: begin[c]["v"] for c in columns})
    rest = F.slice("steps", F.lit(2), F.size("steps"))
    final = steps.select("case_number", F.aggregate(rest, begin, merged).alias("s"))
    counted = first_file.eqNullSafe(last_file) | F.col("s.step").eqNullSafe(last_file)
    out = final.select("case_number", "s.date", *[f"s.{c}" for c in columns], F.when(counted, F.col("s.n")).otherwise(F.lit(1)).cast("bigint").alias("num_hearings"))
    return out.select(*schemas.CASE_COLUMNS, *schemas.STORE_NOTES_COLUMNS)
