"""Jobs over landed court pages: docket calendars and case detail pages.

Pages are parsed once (a narrow Python map) and everything else is native.
A page landed twice (same ``page_id``) is an identical copy, so copies are
removed on the small extracted rows rather than by shuffling HTML. Docket keys
are matched to their latest case page with one aggregation on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtrecs import schemas
from courtrecs.functions.casenum import case_url, docket_url
from courtrecs.functions.dates import calendar_parts
from courtrecs.functions.history import evicted_flag, outcome_entries, writ_flag
from courtrecs.operators import extract, merge, rollups
from courtrecs.session import new_run_dir, shared_root
from courtrecs.sources import backups, store
from courtrecs.sources.html import parse_tables
from courtrecs.tables import read_table

DOCKET_KEY = ["case_number", "date", "room"]
CASE_PAGE_KEYS = ["page_id", "case_number", "date", "room", "fetched_at"]


# ---------------------------------------------------------------- inputs


def case_pages(spark: SparkSession, tables_dir: str, where=None) -> DataFrame:
    df = read_table(spark, tables_dir, "case_pages")
    return df.where(where) if where is not None else df


def docket_pages(spark: SparkSession, tables_dir: str, where=None) -> DataFrame:
    df = read_table(spark, tables_dir, "docket_pages")
    return df.where(where) if where is not None else df


def parsed_case_pages(pages: DataFrame) -> DataFrame:
    return parse_tables(pages, keep=CASE_PAGE_KEYS, cell_fields=["tag", "text"])


# ---------------------------------------------------------------- docket side


def docket_rows_of(pages: DataFrame) -> DataFrame:
    parsed = parse_tables(pages, keep=["page_id", "date", "room"], cell_fields=["classes", "text"])
    return extract.docket_rows(parsed, ["page_id", "date", "room"])


def docket_cleanup_of(pages: DataFrame) -> DataFrame:
    """Docket entries: header and vacated rows dropped; date and room from the request."""
    rows = docket_rows_of(pages).where((F.col("row_idx") > 0) & F.col("case_no").isNotNull())
    return rows.select("page_id", "row_idx", F.col("case_no").alias("case_number"), "date", "room")


def distinct_docket_of(pages: DataFrame) -> DataFrame:
    return docket_cleanup_of(pages).select(*DOCKET_KEY).distinct()


def docket_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = docket_rows_of(docket_pages(spark, tables_dir)).drop("date", "room")
    return rows.dropDuplicates(["page_id", "row_idx"])


def docket_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docket_cleanup_of(docket_pages(spark, tables_dir)).dropDuplicates(["page_id", "row_idx"])


def distinct_docket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_docket_of(docket_pages(spark, tables_dir))


def request_urls(spark: SparkSession, tables_dir: str, base_url: str = "https://court.example/") -> DataFrame:
    """The calendar and case page URL of every docket entry: a fetch list."""
    keys = distinct_docket(spark, tables_dir)
    return keys.select(
        *DOCKET_KEY,
        docket_url(base_url, F.col("date"), F.col("room")).alias("docket_url"),
        case_url(base_url, F.col("case_number"), F.col("date"), F.col("room")).alias("case_url"),
    )


def docket_grid(spark: SparkSession, first_date, last_date, rooms: list[str] = schemas.ROOMS) -> DataFrame:
    """Every date of an inclusive range crossed with the rooms; an inverted range gives no rows."""
    first, last = F.lit(first_date).cast("date"), F.lit(last_date).cast("date")
    days = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).otherwise(F.array().cast("array<date>"))
    return spark.range(1).select(F.explode(days).alias("date")).select(
        "date", F.explode(F.array(*[F.lit(r) for r in rooms])).alias("room")
    )


def in_range(first_date, last_date, rooms: list[str] = schemas.ROOMS):
    """Filter on (date, room) equal to a docket-grid membership test; pushed into the scan."""
    return F.col("date").between(F.lit(first_date).cast("date"), F.lit(last_date).cast("date")) & F.col("room").isin(*rooms)


def pending_fetch_list(
    spark: SparkSession, tables_dir: str, first_date: str = "2019-01-02", last_date: str = "2021-12-30"
) -> DataFrame:
    """Calendars of the range never fetched, and docket entries whose case page was never fetched."""
    grid = docket_grid(spark, first_date, last_date)
    fetched = docket_pages(spark, tables_dir, in_range(first_date, last_date)).select("date", "room")
    missing_dockets = grid.join(fetched, ["date", "room"], "left_anti").select(
        F.lit("docket").alias("kind"), F.lit("").alias("case_number"), "date", "room"
    )
    dates = F.col("date").between(F.lit(first_date).cast("date"), F.lit(last_date).cast("date"))
    keys = distinct_docket_of(docket_pages(spark, tables_dir, dates))
    pages = case_pages(spark, tables_dir).select(*DOCKET_KEY)
    missing_cases = keys.join(pages, DOCKET_KEY, "left_anti").select(F.lit("case").alias("kind"), *DOCKET_KEY)
    return missing_dockets.unionByName(missing_cases).distinct()


# ---------------------------------------------------------------- case pages


def case_records_all(pages: DataFrame) -> DataFrame:
    """Core columns and reject reason of every case page fetch (copies included)."""
    recs = extract.case_records(parsed_case_pages(pages), CASE_PAGE_KEYS)
    return recs.withColumn("scraped_on", F.to_date("fetched_at"))


RECORD_COLUMNS = ["page_id"] + schemas.CORE_COLUMNS


def case_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = case_records_all(case_pages(spark, tables_dir)).where(F.col("reject_reason").isNull())
    return recs.select(*RECORD_COLUMNS).dropDuplicates(["page_id"])


def labelled_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parsed_case_pages(case_pages(spark, tables_dir))
    status = extract.first_table_with_class(F.col("tables"), "status")
    per_label = F.array(
        *[
            F.struct(F.lit(label).alias("label"), extract.labelled_value_hits(status, label).alias("hits"))
            for label, _ in extract.STATUS_LABELS
        ]
    )
    rows = parsed.where(status.isNotNull()).select("page_id", F.explode(per_label).alias("_l"))
    out = rows.select(
        "page_id",
        F.col("_l.label").alias("label"),
        F.size("_l.hits").cast("int").alias("hits"),
        extract.labelled_value(F.col("_l.hits")).alias("value"),
    )
    return out.dropDuplicates(["page_id", "label"])


def class_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parsed_case_pages(case_pages(spark, tables_dir))
    rows = extract.class_table_rows(parsed, ["page_id"])
    return rows.dropDuplicates(["page_id", "table_class", "table_idx", "row_idx"])


def party_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = class_table_rows(spark, tables_dir).where(F.col("table_class") == "party")
    role = F.col("cells")["Party Type"]
    return rows.where(role.isin("PLAINTIFF", "DEFENDANT")).select(
        "page_id",
        "table_idx",
        "row_idx",
        role.alias("role"),
        F.col("cells")["Name"].alias("name"),
        F.col("cells")["Attorney Name"].alias("attorney"),
    )


def party_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parsed_case_pages(case_pages(spark, tables_dir))
    party_tables = extract.tables_with_class(F.col("tables"), "party")
    rows = F.flatten(F.transform(party_tables, extract.kept_row_maps))
    cols = extract.party_columns(rows, null_when_empty=True)
    out = parsed.where(F.size(party_tables) > 0).select("page_id", *[cols[c].alias(c) for c in
                                                                    ["plaintiff", "defendant", "plaintiff_attorney", "defendant_attorney"]])
    return out.dropDuplicates(["page_id"])


def pack_action_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    from courtrecs.functions.history import pack_actions

    parsed = parsed_case_pages(case_pages(spark, tables_dir))
    actions = extract.first_table_with_class(F.col("tables"), "actions")
    rows = extract.kept_row_maps(actions)
    out = parsed.where(actions.isNotNull()).select(
        "page_id", F.size(rows).cast("int").alias("n_actions"), pack_actions(rows).alias("action_history")
    )
    return out.dropDuplicates(["page_id"])


# ---------------------------------------------------------------- docket -> case page


def without_private_data(records: DataFrame) -> DataFrame:
    """Records of other case types lose what names their parties, so that no job stores or moves it."""
    named = ["case_title", "plaintiff", "defendant", "plaintiff_attorney", "defendant_attorney", "action_history"]
    return records.withColumns({c: F.when(F.col("type") == "FED", F.col(c)) for c in named})


def latest_fetch_per_key(records: DataFrame) -> DataFrame:
    """Per docket key, the record of the latest fetch (ties: larger page_id) and the fetch count.

    One aggregation on the key, partial before the shuffle; copies of a page
    are identical, so they cannot change the winner.
    """
    payload = F.struct(*[F.col(c) for c in records.columns if c not in DOCKET_KEY])
    return records.groupBy(*DOCKET_KEY).agg(
        F.max_by(payload, F.struct("fetched_at", "page_id")).alias("_rec"),
        F.count_distinct("page_id").alias("n_fetches"),
    )


def docket_case_lookup_of(dockets: DataFrame, pages: DataFrame) -> DataFrame:
    keys = distinct_docket_of(dockets)
    fetches = latest_fetch_per_key(pages.select(*CASE_PAGE_KEYS))
    joined = keys.join(fetches, DOCKET_KEY, "left")
    return joined.select(
        *DOCKET_KEY, F.col("_rec.page_id").alias("page_id"), F.coalesce("n_fetches", F.lit(0)).cast("bigint").alias("n_fetches")
    )


def docket_case_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docket_case_lookup_of(docket_pages(spark, tables_dir), case_pages(spark, tables_dir))


def match_keys(keys: DataFrame, chosen: DataFrame) -> DataFrame:
    """Docket keys left-joined to their chosen record (``_rec``), with the reject reason."""
    joined = keys.join(chosen.select(*DOCKET_KEY, "_rec"), DOCKET_KEY, "left")
    reason = F.when(F.col("_rec").isNull(), F.lit("no_page")).otherwise(F.col("_rec.reject_reason"))
    return joined.select(*DOCKET_KEY, "_rec", reason.alias("reason"))


def matched_records(dockets: DataFrame, pages: DataFrame) -> DataFrame:
    """Every distinct docket key with its chosen case record (null when no page) and reason."""
    return match_keys(distinct_docket_of(dockets), latest_fetch_per_key(without_private_data(case_records_all(pages))))


def rejects_of(matched: DataFrame) -> DataFrame:
    """Keys whose page is missing or unreadable: keys, page id and reason only."""
    return matched.where(F.col("reason").isNotNull()).select(*DOCKET_KEY, F.col("_rec.page_id").alias("page_id"), "reason")


def cases_of(matched: DataFrame) -> DataFrame:
    """Readable FED records enriched as one row per docket hearing."""
    ok = matched.where(F.col("reason").isNull() & (F.col("_rec.type") == F.lit("FED")))
    core = ok.select(
        *DOCKET_KEY,
        *[F.col(f"_rec.{c}").alias(c) for c in schemas.CORE_COLUMNS if c not in DOCKET_KEY],
    )
    year, month, week = calendar_parts(F.col("date"))
    parsed = core.withColumn("_e", outcome_entries(F.col("action_history")))
    return parsed.select(
        *schemas.CORE_COLUMNS,
        year.alias("year"),
        month.alias("month"),
        week.alias("week"),
        writ_flag(F.col("_e")).alias("writ_of_restitution"),
        evicted_flag(F.col("_e")).alias("evicted_flag"),
        F.lit(1).cast("bigint").alias("num_hearings"),
    )


def case_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects_of(matched_records(docket_pages(spark, tables_dir), case_pages(spark, tables_dir)))


def page_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched FED case rows of all landed pages, one per docket hearing; writes nothing."""
    return cases_of(matched_records(docket_pages(spark, tables_dir), case_pages(spark, tables_dir)))


def save_report(report: DataFrame, out_root: str, name: str) -> DataFrame:
    """Write a report of this run beside those of earlier runs (``<name>/run=<id>``), and read it back."""
    path = f"{out_root}/{name}/run={store.new_snapshot_id()}"
    report.write.parquet(path)
    return report.sparkSession.read.parquet(path)


def save_cases(dockets: DataFrame, pages: DataFrame, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Case rows and rejected docket keys of the pages, parsed once; writes ``backups/`` and ``rejects/``."""
    shared_root(dockets.sparkSession)
    matched = matched_records(dockets, pages).checkpoint()
    cases = cases_of(matched)
    backups.write_case_backups(cases, f"{out_root}/backups")
    return cases, save_report(rejects_of(matched), out_root, "rejects")


def pages_to_cases(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Enriched FED case rows, one per docket hearing.

    Also writes the rows as CSV backups and the keys whose page is missing or
    unreadable, under ``out_root`` (a new shared folder unless given).
    """
    out_root = out_root or new_run_dir(spark, "pages_to_cases")
    return save_cases(docket_pages(spark, tables_dir), case_pages(spark, tables_dir), out_root)[0]


def pages_weekly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly totals from pages alone: each case once, in the week of its latest hearing."""
    cases = page_cases(spark, tables_dir)
    columns = [c for c in schemas.CASE_COLUMNS if c != "num_hearings"]
    latest = merge.latest_values(cases, columns, [F.col("date"), F.col("scraped_on"), F.col("room")], count_column=None)
    year, _, week = calendar_parts(F.col("date"))
    return rollups.weekly_totals(latest.withColumns({"year": year, "week": week}))
