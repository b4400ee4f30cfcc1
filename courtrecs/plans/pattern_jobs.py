"""Patterns over many cases: how long evictions take, when landlords file more than usual, usual courses, and misspelt names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtrecs.functions.dates import week_start
from courtrecs.functions.history import evicted_flag, last_writ_time, normalize_action, parse_history
from courtrecs.plans import report_jobs, store_jobs
from courtrecs.session import shared_root


def _first_action(entries: Column) -> Column:
    return F.array_min(F.transform(entries, lambda e: e["ts"])).cast("date")


def eviction_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year of filing, the share of cases not evicted after a number of days (Kaplan-Meier estimate).

    A case is followed from its first court action to the standing writ, or to the day its page was read. The
    windows run over days, of which a year's cases have few, not over cases.
    """
    entries = F.col("entries")
    cases = store_jobs.current_fed_cases(spark, tables_dir).select("scraped_on", parse_history(F.col("action_history")).alias("entries"))
    timed = cases.select("scraped_on", evicted_flag(entries).alias("evicted"), last_writ_time(entries).cast("date").alias("writ"), _first_action(entries).alias("start"))
    end = F.when(F.col("evicted"), F.col("writ")).otherwise(F.col("scraped_on"))
    followed = timed.select(F.year("start").alias("start_year"), F.date_diff(end, "start").alias("days"), "evicted").where("days >= 0")
    per_day = followed.groupBy("start_year", "days").agg(F.count("*").alias("cases"), F.count_if("evicted").alias("evictions"))
    by_day = Window.partitionBy("start_year").orderBy("days")
    left = F.sum("cases").over(Window.partitionBy("start_year").orderBy(F.desc("days")))
    risks = per_day.withColumn("at_risk", left).where("evictions > 0")
    kept = F.product(1 - F.col("evictions") / F.col("at_risk")).over(by_day)
    return risks.select("start_year", "days", "at_risk", "evictions", kept.alias("not_evicted"))


def filing_surges(spark: SparkSession, tables_dir: str, min_cases: int = 5) -> DataFrame:
    """The period in which a landlord's filings exceed its share of all filings most, by a scan over all its periods.

    A best period begins and ends in weeks in which the landlord files. Each landlord is reduced to its weeks first, of which the calendar
    bounds the number, however many cases it has.
    """
    filed = _first_action(parse_history(F.col("action_history")))
    cases = store_jobs.current_fed_cases(spark, tables_dir).select(
        normalize_action(F.col("plaintiff")).alias("key"), F.trim("plaintiff").alias("landlord"), week_start(filed).alias("week")
    )
    weekly = cases.where("key <> '' and week is not null").groupBy("key", "week").agg(F.min("landlord").alias("landlord"), F.count("*").alias("n"))
    # One row a week, so this window stays small.
    everyone = weekly.groupBy("week").agg(F.sum("n").alias("all"))
    everyone = everyone.select("week", "all", F.sum("all").over(Window.orderBy("week")).alias("until"), F.sum("all").over(Window.partitionBy()).alias("total"))
    own = Window.partitionBy("key").orderBy("week")
    placed = weekly.join(everyone, "week").withColumn("own_until", F.sum("n").over(own))
    week = F.struct("week", "n", "own_until", "all", "until")
    landlords = placed.groupBy("key").agg(
        F.min("landlord").alias("landlord"), F.sum("n").alias("total_cases"), F.max("total").alias("total"), F.sort_array(F.collect_list(week)).alias("weeks")
    )
    begun = landlords.where(F.col("total_cases") >= min_cases).select("*", F.posexplode("weeks").alias("i", "first"))

    def period(last: Column) -> Column:
        c = (last["own_until"] - F.col("first.own_until") + F.col("first.n")).cast("double")
        share = (last["until"] - F.col("first.until") + F.col("first.all")) / F.col("total")
        e, whole = F.col("total_cases") * share, F.col("total_cases")
        rest = F.when(c < whole, (whole - c) * F.ln((whole - c) / (whole - e))).otherwise(0.0)
        gain = F.when(c > e, c * F.ln(c / e) + rest)
        shortest = F.date_diff(F.col("first.week"), last["week"])
        return F.struct(gain.alias("gain"), shortest.alias("shortest"), last["week"].alias("last_week"), c.cast("long").alias("cases"), e.alias("expected"))

    periods = F.transform(F.slice("weeks", F.col("i") + 1, F.size("weeks")), period)
    best = begun.select("key", "landlord", "total_cases", "first.week", F.array_max(F.filter(periods, lambda p: p["gain"].isNotNull())).alias("p"))
    earliest = F.struct("p.gain", "p.shortest", F.date_diff(F.lit("1970-01-01").cast("date"), "week"))
    chosen = best.where("p is not null").groupBy("key", "landlord", "total_cases").agg(F.max_by(F.struct("week", "p"), earliest).alias("b"))
    return chosen.select("landlord", F.col("b.week").alias("first_week"), "b.p.last_week", "total_cases", "b.p.cases", "b.p.expected", "b.p.gain")


def case_courses(spark: SparkSession, tables_dir: str, min_share: float = 0.05) -> DataFrame:
    """Orders of court actions on ever later days that many cases share, and how many of these end in eviction.

    Courses grow by one action a pass, from those that enough cases follow. A case keeps what is left of its
    history after the earliest way to follow a course, which is all that longer ones can use: the actions of each
    later day, without those that too few cases take there. Cases with the same left are counted together.
    """
    shared_root(spark)
    entries = F.col("entries")
    cases = store_jobs.current_fed_cases(spark, tables_dir).select(parse_history(F.col("action_history")).alias("entries"))
    dated = F.filter(entries, lambda e: e["ts"].isNotNull() & (e["action"] != ""))
    taken = F.array_sort(F.array_distinct(F.transform(dated, lambda e: F.struct(e["ts"].cast("date").alias("day"), e["action"].alias("action")))))
    cases = cases.select(evicted_flag(entries).cast("long").alias("evictions"), taken.alias("taken"))
    dates = F.array_distinct(F.transform("taken", lambda e: e["day"]))
    days = F.transform(dates, lambda d: F.transform(F.filter("taken", lambda e: e["day"] == d), lambda e: e["action"]))
    cases = cases.select(F.array().cast("array<string>").alias("course"), days.alias("days"), F.lit(1).alias("cases"), "evictions")
    rows, found = _counted(cases, "course", "days").checkpoint(), None
    total = rows.agg(F.sum("cases")).first()[0] or 1
    while True:
        steps = rows.select("course", F.explode(F.array_distinct(F.flatten("days"))).alias("action"), "cases", "evictions")
        usual = _counted(steps, "course", "action").where(F.col("cases") / F.lit(total) >= min_share).checkpoint()
        courses = usual.select(F.array_append("course", F.col("action")).alias("course"), "cases", "evictions")
        found = courses if found is None else found.union(courses)
        if usual.isEmpty():
            return found
        # A longer course is no more usual than the same without one action, so other actions can go.
        following = usual.groupBy("course").agg(F.collect_set("action").alias("usual"))
        left = F.filter(F.transform("days", lambda d: F.array_intersect(d, F.col("usual"))), lambda d: F.size(d) > 0)
        rows = _counted(rows.join(F.broadcast(following), "course").select("course", left.alias("days"), "cases", "evictions"), "course", "days")
        rows = rows.select("*", F.explode(F.array_distinct(F.flatten("days"))).alias("action"))
        first = F.array_position(F.transform("days", lambda d: F.array_contains(d, F.col("action"))), True)
        later = F.slice("days", first.cast("int") + 1, F.size("days"))
        rows = rows.select(F.array_append("course", F.col("action")).alias("course"), later.alias("days"), "cases", "evictions")
        rows = _counted(rows.where(F.size("days") > 0), "course", "days").checkpoint()


def _counted(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("cases").alias("cases"), F.sum("evictions").alias("evictions"))


def within_edits(names: DataFrame, max_edits: int) -> DataFrame:
    """Pairs ``(a, b, edits)``, a < b, of the distinct texts of ``names(name)`` that at most ``max_edits`` changed characters tell apart.

    Two such texts become equal when up to that many characters are left out of each. So texts meet
    by what remains of them, and common endings bring no others together.
    """

    def shorter(text: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    names = names.select("name", F.array("name").alias("left"))
    for _ in range(max_edits):
        names = names.withColumn("left", F.array_distinct(F.concat("left", F.flatten(F.transform("left", shorter)))))
    keys = names.select("name", F.explode(F.transform("left", lambda v: F.xxhash64(v))).alias("key"))
    pairs = keys.withColumnRenamed("name", "a").join(keys.withColumnRenamed("name", "b"), "key").where("a < b").select("a", "b").distinct()
    return pairs.withColumn("edits", F.levenshtein("a", "b")).where(F.col("edits") <= max_edits)


def misspelt_landlords(spark: SparkSession, tables_dir: str, max_edits: int = 2) -> DataFrame:
    """Pairs of landlords whose names differ by a few letters; the one with fewer cases is probably the other, misspelt."""
    named = report_jobs.landlords_by_case(spark, tables_dir)
    landlords = named.groupBy("key").agg(F.min("landlord").alias("name"), F.count("*").alias("cases")).checkpoint()
    pairs = within_edits(landlords.select(F.col("key").alias("name")), max_edits)
    sides = [landlords.select(F.col("key").alias(k), F.struct(-F.col("cases"), "name", "cases").alias(f"{k}_side")) for k in ("a", "b")]
    both = pairs.join(sides[0], "a").join(sides[1], "b").select("edits", F.sort_array(F.array("a_side", "b_side")).alias("s"))
    likely, other = F.col("s")[0], F.col("s")[1]
    return both.select(
        other["name"].alias("landlord"), likely["name"].alias("likely_landlord"), "edits", other["cases"].alias("cases"), likely["cases"].alias("likely_cases")
    )
