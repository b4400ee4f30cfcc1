"""Estimates over landed case pages with a stated error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtrecs.functions.dates import week_start
from courtrecs.plans import page_jobs
from courtrecs.tables import read_table


def approx_distinct_cases_weekly(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct case numbers with a page per hearing week, by HyperLogLog++.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps the
    estimates well inside 5%. The sketches merge map-side, so each task sends
    one small sketch per week whatever the page volume.
    """
    pages = read_table(spark, tables_dir, "case_pages").select("case_number", "date")
    return pages.groupBy(week_start(F.col("date")).alias("week_start")).agg(
        F.approx_count_distinct("case_number", rsd).cast("double").alias("cases_estimate")
    )


def approx_top_plaintiffs(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The plaintiff values named on the most readable page fetches.

    Counts are exact: a hash aggregation with map-side combining sends one
    partial count per plaintiff per task, which is as cheap as a sketch here
    and meets any error bound.
    """
    recs = page_jobs.case_records(spark, tables_dir).select("plaintiff")
    counts = recs.groupBy("plaintiff").agg(F.count(F.lit(1)).cast("double").alias("pages_estimate"))
    return counts.orderBy(F.col("pages_estimate").desc(), F.col("plaintiff").asc()).limit(top)
