"""Column lists and types of the case tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve columns extracted from a case page, in published order.
CORE_COLUMNS = [
    "case_number",
    "date",
    "room",
    "case_title",
    "type",
    "total_amount",
    "plaintiff",
    "defendant",
    "plaintiff_attorney",
    "defendant_attorney",
    "action_history",
    "scraped_on",
]

# The six columns computed from the core ones.
DERIVED_COLUMNS = [
    "year",
    "month",
    "week",
    "writ_of_restitution",
    "evicted_flag",
    "num_hearings",
]

CASE_COLUMNS = CORE_COLUMNS + DERIVED_COLUMNS

# Hand-kept columns of the exported store.
STORE_NOTES_COLUMNS = ["notes", "outreach_status", "volunteer"]

COLUMN_TYPES = {
    "date": T.DateType(),
    "scraped_on": T.DateType(),
    "year": T.IntegerType(),
    "month": T.IntegerType(),
    "week": T.IntegerType(),
    "writ_of_restitution": T.BooleanType(),
    "evicted_flag": T.BooleanType(),
    "num_hearings": T.LongType(),
}


def column_type(name: str) -> T.DataType:
    return COLUMN_TYPES.get(name, T.StringType())


def case_schema(extra_string_columns: list[str] | None = None) -> T.StructType:
    names = CASE_COLUMNS + list(extra_string_columns or [])
    return T.StructType([T.StructField(n, column_type(n), True) for n in names])


# The four courtrooms whose calendars are collected.
ROOMS = ["104", "170", "186", "175"]

MEASURE_COLUMNS = [
    "num_fed_hearings",
    "num_writ_restitution",
    "num_evictions",
    "eviction_rate",
    "judgement_rate",
    "mediation_rate",
]
