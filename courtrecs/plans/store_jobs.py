"""Jobs over the exported case store: restore, key checks, the one-row-per-case
reduction, outcome flags, and the weekly / monthly statistics.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the landed
Parquet tables, and returns a DataFrame without running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtrecs import schemas
from courtrecs.functions import history
from courtrecs.functions.dates import calendar_parts, parse_flag, week_start as monday_of
from courtrecs.operators import cleaning, enrich, merge, rollups
from courtrecs.operators.numbering import global_row_number
from courtrecs.sources.store import restore_types
from courtrecs.tables import read_table


def stored_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_cases")


def case_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table with its column types restored, every row kept."""
    return restore_types(stored_raw(spark, tables_dir))


def valid_case_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows with a usable case key and hearing date."""
    return cleaning.valid_case_keys(case_table_scan(spark, tables_dir))


def fed_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows of eviction (FED) cases."""
    return cleaning.fed_cases(case_table_scan(spark, tables_dir))


def latest_per_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store reduced to one row per case (a merge with no batch)."""
    return merge.merge_batch(case_table_scan(spark, tables_dir), None)


def current_fed_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.fed_cases(latest_per_case(spark, tables_dir))


def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.monthly_totals(current_fed_cases(spark, tables_dir))


def weekly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.weekly_totals(current_fed_cases(spark, tables_dir))


def weekly_totals_iso(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.weekly_totals_iso(current_fed_cases(spark, tables_dir))


def outcome_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.overall_rates(current_fed_cases(spark, tables_dir))


def main_evictors(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The plaintiffs with the most current FED cases, with writs, evictions and rate.

    The per-plaintiff counts aggregate map-side, so a landlord holding a large
    share of the cases adds no skew; only the top rows reach the driver.
    """
    agg = (
        current_fed_cases(spark, tables_dir)
        .groupBy("plaintiff")
        .agg(
            F.count(F.lit(1)).alias("cases"),
            F.count_if(F.coalesce("writ_of_restitution", F.lit(False))).alias("writs"),
            F.count_if(F.coalesce("evicted_flag", F.lit(False))).alias("evictions"),
        )
        .orderBy(F.col("cases").desc(), F.col("plaintiff").asc())
        .limit(top)
    )
    ranked = agg.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("cases").desc(), F.col("plaintiff").asc()))
    )
    return ranked.select(
        F.col("rank").cast("int"),
        "plaintiff",
        "cases",
        "writs",
        "evictions",
        F.try_divide(F.col("evictions").cast("double"), F.col("cases")).alias("eviction_rate"),
    )


def calendar_parts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    dates = case_table_scan(spark, tables_dir).select("date").where(F.col("date").isNotNull()).distinct()
    year, month, week = calendar_parts(F.col("date"))
    return dates.select("date", year.alias("year"), month.alias("month"), week.alias("week"))


def week_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    dates = case_table_scan(spark, tables_dir).select("date").where(F.col("date").isNotNull()).distinct()
    return dates.select("date", monday_of(F.col("date")).alias("week_start"))


def parse_flag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = stored_raw(spark, tables_dir)
    texts = raw.select(F.col("writ_of_restitution").alias("text")).union(raw.select(F.col("evicted_flag").alias("text")))
    return texts.where(F.col("text").isNotNull()).distinct().select("text", parse_flag(F.col("text")).alias("flag"))


def hearings_per_case_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.hearings_per_case_date(valid_case_keys(spark, tables_dir))


def attach_num_hearings(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = valid_case_keys(spark, tables_dir).select("case_number", "date", "room")
    return enrich.attach_num_hearings(rows)


def split_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.split_notes(case_table_scan(spark, tables_dir))


def cases_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-row-per-case table numbered in (date, case_number) order."""
    cases = latest_per_case(spark, tables_dir).select("case_number", "date")
    numbered = global_row_number(cases, [F.col("date").asc_nulls_first(), F.col("case_number").asc()])
    return numbered.select("row_no", "case_number", "date")


def store_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case keys that are blank, the text 'nan', or on more than one row."""
    raw = stored_raw(spark, tables_dir)
    whole_row = F.struct(*[cleaning.q(c) for c in raw.columns])
    agg = (
        raw.where(F.col("case_number").isNotNull())
        .groupBy("case_number")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(whole_row).alias("distinct_rows"))
    )
    problem = (
        F.when(F.col("case_number") == "", "blank")
        .when(F.col("case_number") == "nan", "nan")
        .when(F.col("rows") > 1, "repeated")
    )
    return agg.withColumn("problem", problem).where(F.col("problem").isNotNull())


def _distinct_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_raw(spark, tables_dir).select("action_history").where(F.col("action_history").isNotNull()).distinct()


def parse_action_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct packed history split into dated, normalized entries."""
    parsed = _distinct_histories(spark, tables_dir).select(
        "action_history", F.inline(history.parse_history(F.col("action_history")))
    )
    return parsed.select("action_history", "pos", "act_date_text", "ts", "description", "status", "action")


def normalize_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    descriptions = parse_action_history(spark, tables_dir).select("description").distinct()
    return descriptions.select("description", history.normalize_action(F.col("description")).alias("action"))


def writ_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries = history.parse_history(F.col("action_history"))
    return _distinct_histories(spark, tables_dir).select(
        "action_history", history.writ_flag(entries).alias("writ_of_restitution")
    )


def evicted_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = _distinct_histories(spark, tables_dir).withColumn("_e", history.parse_history(F.col("action_history")))
    return parsed.select(
        "action_history",
        history.writ_flag(F.col("_e")).alias("writ_of_restitution"),
        history.evicted_flag(F.col("_e")).alias("evicted_flag"),
    )


def actions_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = _distinct_histories(spark, tables_dir).withColumn("_e", history.parse_history(F.col("action_history")))
    return parsed.where(F.size("_e") > 0).select("action_history", history.actions_by_time(F.col("_e")).alias("actions"))


def unparsed_action_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undated action entries over all stored rows, counted by their date text.

    Histories are first counted per distinct text (map-side), so each text is
    parsed once however many rows repeat it.
    """
    per_text = (
        stored_raw(spark, tables_dir)
        .where(F.col("action_history").isNotNull())
        .groupBy("action_history")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    entries = per_text.select("_rows", F.inline(history.parse_history(F.col("action_history"))))
    return entries.where(F.col("ts").isNull()).groupBy("act_date_text").agg(F.sum("_rows").cast("bigint").alias("entries"))


def stored_flag_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose stored flags disagree with flags recomputed from their history."""
    raw = stored_raw(spark, tables_dir).where(cleaning.valid_key("case_number", None))
    parsed = raw.select(
        "case_number",
        "date",
        parse_flag(F.col("writ_of_restitution")).alias("stored_writ"),
        parse_flag(F.col("evicted_flag")).alias("stored_evicted"),
        history.parse_history(F.col("action_history")).alias("_e"),
    )
    flags = parsed.select(
        "case_number",
        "date",
        "stored_writ",
        "stored_evicted",
        history.writ_flag(F.col("_e")).alias("writ"),
        history.evicted_flag(F.col("_e")).alias("evicted"),
    )
    return flags.where(~F.col("stored_writ").eqNullSafe(F.col("writ")) | ~F.col("stored_evicted").eqNullSafe(F.col("evicted")))


def enrich_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored core columns with the derived columns recomputed."""
    core = valid_case_keys(spark, tables_dir).select(*schemas.CORE_COLUMNS)
    return enrich.enrich_cases(core)
