"""Reports on filings, outcomes and page quality, over the case store and the landed pages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtrecs import schemas
from courtrecs.functions.dates import canonical_date, week_start
from courtrecs.functions.history import evicted_flag, last_writ_time, normalize_action, parse_history, writ_flag
from courtrecs.operators import extract
from courtrecs.operators.components import connected_components
from courtrecs.plans import county_jobs, page_jobs, publish_jobs, store_jobs
from courtrecs.session import shared_root


def docket_rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected docket keys per hearing week and reason, beside all docket keys of the week."""
    matched = page_jobs.matched_records(page_jobs.docket_pages(spark, tables_dir), page_jobs.case_pages(spark, tables_dir))
    counts = matched.groupBy(week_start(F.col("date")).alias("week_start"), "reason").agg(F.count("*").alias("rejects"))
    # A week has one row for each reason, so these windows stay small.
    total = F.sum("rejects").over(Window.partitionBy("week_start"))
    return counts.withColumn("docket_keys", total).where("reason is not null")


def plaintiff_attorney_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writ and eviction rates per plaintiff attorney; cases without one count under ''."""
    names = F.transform(F.split(F.coalesce("plaintiff_attorney", F.lit("")), ", "), F.trim)
    named = F.array_distinct(F.filter(names, lambda n: n != ""))
    attorney = F.explode(F.when(F.size(named) > 0, named).otherwise(F.array(F.lit("")))).alias("attorney")
    cases = store_jobs.current_fed_cases(spark, tables_dir).select(attorney, "writ_of_restitution", "evicted_flag")
    counts = cases.groupBy("attorney").agg(
        F.count("*").alias("cases"),
        F.count_if("writ_of_restitution").alias("writs"),
        F.count_if("evicted_flag").alias("evictions"),
    )
    return counts.withColumns(
        {"judgement_rate": F.col("writs") / F.col("cases"), "eviction_rate": F.col("evictions") / F.col("cases")}
    )


def hearing_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between a case's consecutive hearing dates, as its action history lists them."""
    hearings = F.filter(
        parse_history(F.col("action_history")), lambda e: (e["action"] == "FEDHEARING") & e["ts"].isNotNull()
    )
    dates = F.array_sort(F.array_distinct(F.transform(hearings, lambda e: e["ts"].cast("date"))))
    cases = store_jobs.latest_per_case(spark, tables_dir).select("case_number", dates.alias("dates"))
    later = F.slice("dates", F.lit(2), F.size("dates"))
    pairs = F.transform(later, lambda d, i: F.struct(d.alias("hearing_date"), F.get("dates", i).alias("previous_date")))
    gaps = cases.where(F.size("dates") > 1).select("case_number", F.inline(pairs))
    return gaps.withColumn("gap_days", F.date_diff("hearing_date", "previous_date"))


def repeat_filings(
    spark: SparkSession, tables_dir: str, ignored_names: tuple[str, ...] = ("ALL OTHER OCCUPANTS",)
) -> DataFrame:
    """Defendants whom one plaintiff sued in two or more cases, names compared by letters and digits only."""
    cases = store_jobs.current_fed_cases(spark, tables_dir).select(
        "case_number", "date", "evicted_flag", "plaintiff", F.explode(F.split("defendant", r"\|")).alias("defendant")
    )
    keyed = cases.withColumns({"p": normalize_action(F.col("plaintiff")), "d": normalize_action(F.col("defendant"))})
    ignored = [normalize_action(F.lit(n)) for n in ("", *ignored_names)]
    keyed = keyed.where((F.col("p") != "") & ~F.col("d").isin(*ignored))
    spelled = [F.min(F.trim(c)).alias(c) for c in ("plaintiff", "defendant")]
    # A defendant listed twice in a case counts once.
    per_case = keyed.groupBy("p", "d", "case_number").agg(
        *spelled, F.max("date").alias("date"), F.max("evicted_flag").alias("evicted_flag")
    )
    pairs = per_case.groupBy("p", "d").agg(
        *spelled,
        F.count("*").alias("cases"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if("evicted_flag").alias("evictions"),
    )
    return pairs.where("cases > 1").drop("p", "d")


def days_to_eviction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of a case's first court action: cases, evictions, and the median days to the latest writ."""
    entries = F.col("entries")
    cases = store_jobs.current_fed_cases(spark, tables_dir).select(parse_history(F.col("action_history")).alias("entries"))
    timed = cases.select(
        F.array_min(F.transform(entries, lambda e: e["ts"])).cast("date").alias("start"),
        evicted_flag(entries).alias("evicted"),
        last_writ_time(entries).cast("date").alias("writ"),
    ).where("start is not null")
    days = F.when(F.col("evicted"), F.date_diff("writ", "start"))
    return timed.groupBy(F.trunc("start", "month").alias("start_month")).agg(
        F.count("*").alias("cases"), F.count_if("evicted").alias("evictions"), F.median(days).alias("median_days")
    )


def regional_weekly_cases(spark: SparkSession, tables_dir: str, store_location: str = "City Court") -> DataFrame:
    """Eviction cases per court and week, each case once, in the week of its latest hearing."""
    city = store_jobs.current_fed_cases(spark, tables_dir).select(F.lit(store_location).alias("court_location"), "date")
    hearings = county_jobs.fed_hearings(spark, tables_dir).where("case_number <> ''")
    county = hearings.groupBy("court_location", "case_number").agg(F.max(canonical_date(F.col("hearing_date"))).alias("date"))
    cases = city.unionByName(county.drop("case_number")).where("date is not null")
    return cases.groupBy("court_location", week_start(F.col("date")).alias("week_start")).agg(F.count("*").alias("cases"))


def outreach_list(spark: SparkSession, tables_dir: str, first_date: str = "2021-01-01", last_date: str = "2021-12-31") -> DataFrame:
    """Eviction cases heard in a period whose tenants nobody has contacted: no stored row of the case has a note of any kind.

    A case shows its earliest hearing in the period, and how many it has there.
    """
    period = F.col("date").between(F.lit(first_date).cast("date"), F.lit(last_date).cast("date"))
    pages = (page_jobs.docket_pages(spark, tables_dir, period), page_jobs.case_pages(spark, tables_dir, period))
    cases = page_jobs.cases_of(page_jobs.matched_records(*pages))
    noted = reduce(lambda a, b: a | b, [F.coalesce(F.col(c).rlike(r"\S"), F.lit(False)) for c in schemas.STORE_NOTES_COLUMNS])
    contacted = store_jobs.stored_raw(spark, tables_dir).where(noted).select("case_number").distinct()
    first = F.min(F.struct("date", "room", "plaintiff", "defendant")).alias("first")
    heard = cases.groupBy("case_number").agg(first, F.count("*").alias("hearings"))
    return heard.join(contacted, "case_number", "left_anti").select("case_number", "first.*", "hearings")


def batch_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases that the landed pages add to the store, or whose hearing date or outcome they change."""
    watched = ["date", "writ_of_restitution", "evicted_flag"]
    before = store_jobs.latest_per_case(spark, tables_dir)
    before = before.select("case_number", F.lit(True).alias("known"), *[F.col(c).alias(f"old_{c}") for c in watched])
    both = publish_jobs.merge_batch(spark, tables_dir).select("case_number", *watched).join(before, "case_number", "left")
    same = F.lit(True)
    for c in watched:
        same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    change = F.when(F.col("known").isNull(), "new").when(~same, "changed")
    columns = [name for c in watched for name in (f"old_{c}", c)]
    return both.select("case_number", change.alias("change"), *columns).where("change is not null")


def landlords_by_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(case_number, key, landlord)`` once for each plaintiff of an eviction case; ``key`` is the name in letters and digits only."""
    shared_root(spark)
    parsed = page_jobs.parsed_case_pages(page_jobs.case_pages(spark, tables_dir))
    records = extract.case_records(parsed, ["case_number", "tables"]).where("reject_reason is null and type = 'FED'")
    parties = F.flatten(F.transform(extract.tables_with_class(F.col("tables"), "party"), extract.kept_row_maps))
    plaintiffs = F.filter(parties, lambda m: m["Party Type"] == F.lit("PLAINTIFF"))
    names = records.select("case_number", F.explode(F.transform(plaintiffs, lambda m: m["Name"])).alias("name"))
    named = names.select("case_number", normalize_action(F.col("name")).alias("key"), F.trim("name").alias("landlord"))
    return named.where("key <> ''").groupBy("case_number", "key").agg(F.min("landlord").alias("landlord")).checkpoint()


def landlord_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landlords that are plaintiffs of one eviction case, directly or through others, with the size of their group.

    Names are compared by letters and digits only. All plaintiffs of a case are in one group, so a
    case is linked to its first landlord alone and counted once there, however many sue in it.
    """
    named = landlords_by_case(spark, tables_dir)
    landlords = named.groupBy("key").agg(F.min("landlord").alias("landlord"))
    suits = named.select("case_number", "key").join(landlords, "key").select("case_number", "landlord")
    cases = suits.groupBy("case_number").agg(F.min("landlord").alias("first"))
    links = suits.join(cases, "case_number").select(F.col("landlord").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links).withColumnRenamed("id", "landlord")
    members = landlords.select("landlord").join(groups, "landlord", "left")
    members = members.select("landlord", F.coalesce("component", "landlord").alias("group_name"))

    heard = cases.groupBy(F.col("first").alias("landlord")).agg(F.count("*").alias("cases"))
    sizes = members.join(heard, "landlord", "left").groupBy("group_name")
    sizes = sizes.agg(F.count("*").alias("group_landlords"), F.sum("cases").alias("group_cases"))
    return members.join(sizes, "group_name").select("landlord", "group_name", "group_landlords", "group_cases")


def outcome_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known of each case's outcome, and from when to when, by its page fetches in time order.

    Neighbouring fetches with equal flags are one version. Rows are reduced to flags before the one shuffle by case.
    """
    records = page_jobs.case_records_all(page_jobs.case_pages(spark, tables_dir))
    records = records.where("reject_reason is null and type = 'FED'")
    parsed = records.select("case_number", "page_id", "fetched_at", parse_history(F.col("action_history")).alias("entries"))
    flags = {"writ_of_restitution": writ_flag(F.col("entries")), "evicted_flag": evicted_flag(F.col("entries"))}
    fetches = parsed.withColumns(flags).drop("entries").repartition("case_number").dropDuplicates(["case_number", "page_id"])

    order = Window.partitionBy("case_number").orderBy("fetched_at", "page_id")
    before = F.lag(F.struct(*flags)).over(order)
    fetches = fetches.withColumn("changed", (~F.struct(*flags).eqNullSafe(before)).cast("int"))
    fetches = fetches.withColumn("version_no", F.sum("changed").over(order).cast("int"))
    versions = fetches.groupBy("case_number", "version_no", *flags).agg(
        F.min("fetched_at").alias("valid_from"), F.count("*").alias("fetches")
    )
    following = F.lead("valid_from").over(Window.partitionBy("case_number").orderBy("version_no"))
    versions = versions.withColumn("valid_to", following)
    return versions.select("case_number", "version_no", "valid_from", "valid_to", *flags, "fetches")
