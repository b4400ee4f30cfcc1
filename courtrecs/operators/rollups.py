"""Weekly and monthly eviction statistics over the one-row-per-case table.

A case counts once, in the period of its latest hearing; rollups are always
recomputed from the whole table because cases move between periods when heard
again. Aggregation is partial (map-side), so output size is the number of
periods whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtrecs.functions.dates import week_start
from courtrecs.functions.rates import outcome_counts, outcome_rates
from courtrecs.schemas import MEASURE_COLUMNS


def monthly_totals(cases: DataFrame) -> DataFrame:
    """Per (year, month) column values; rows with null parts form their own group."""
    agg = cases.groupBy("year", "month").agg(*outcome_counts())
    return agg.select("year", "month", *agg.columns[2:], *outcome_rates()).orderBy("year", "month")


def weekly_totals(cases: DataFrame) -> DataFrame:
    """Per (calendar year, ISO week) column values, labelled by the Monday of the earliest date.

    Late-December and early-January dates can form two groups with the same
    ``week_start``; that is intended.
    """
    agg = cases.groupBy("year", "week").agg(F.min("date").alias("_first"), *outcome_counts())
    return agg.select(week_start(F.col("_first")).alias("week_start"), *MEASURE_COLUMNS[:3], *outcome_rates()).orderBy(
        "week_start", "num_fed_hearings"
    )


def weekly_totals_iso(cases: DataFrame) -> DataFrame:
    """One row per Monday-start week of the rows' dates; undated rows are left out."""
    agg = (
        cases.where(F.col("date").isNotNull())
        .groupBy(week_start(F.col("date")).alias("week_start"))
        .agg(*outcome_counts())
    )
    return agg.select("week_start", *MEASURE_COLUMNS[:3], *outcome_rates()).orderBy("week_start")


def overall_rates(cases: DataFrame) -> DataFrame:
    """One row of counts and rates over all rows."""
    agg = cases.agg(*outcome_counts())
    return agg.select(*MEASURE_COLUMNS[:3], *outcome_rates())
