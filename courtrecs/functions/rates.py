"""Outcome measures of a group of cases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def outcome_counts(writ: str = "writ_of_restitution", evicted: str = "evicted_flag") -> list[Column]:
    """Rows, rows with a writ, rows evicted (null flags count as not true)."""
    return [
        F.count(F.lit(1)).alias("num_fed_hearings"),
        F.count_if(F.coalesce(F.col(writ), F.lit(False))).alias("num_writ_restitution"),
        F.count_if(F.coalesce(F.col(evicted), F.lit(False))).alias("num_evictions"),
    ]


def outcome_rates() -> list[Column]:
    """The three rates over the counts; a zero denominator gives null."""
    n = F.col("num_fed_hearings")
    writs = F.col("num_writ_restitution")
    evictions = F.col("num_evictions")
    return [
        F.try_divide(evictions.cast("double"), n).alias("eviction_rate"),
        F.try_divide(writs.cast("double"), n).alias("judgement_rate"),
        F.try_divide((writs - evictions).cast("double"), n).alias("mediation_rate"),
    ]
