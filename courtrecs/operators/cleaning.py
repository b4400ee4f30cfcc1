"""Row and column clean-up steps shared by the ingest paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text values of a case key that mean "no key".
MISSING_KEY_TEXTS = ["", "nan"]

# Columns of legacy tabs and backups that are not carried into the case table.
LEGACY_COLUMNS = ["case number", "party_disposition", "initial_disposition"]


def q(name: str) -> Column:
    """Column by exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def lowercase_headers(df: DataFrame) -> DataFrame:
    """Lower-case column names; two names that collide are an error."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        dupes = sorted({c for c in lowered if lowered.count(c) > 1})
        raise ValueError(f"column names collide after lower-casing: {dupes}")
    return df.toDF(*lowered)


def valid_key(key: str = "case_number", date: str | None = "date") -> Column:
    cond = q(key).isNotNull() & ~q(key).isin(*MISSING_KEY_TEXTS)
    if date is not None:
        cond = cond & q(date).isNotNull()
    return cond


def valid_case_keys(df: DataFrame, key: str = "case_number", date: str | None = "date") -> DataFrame:
    """Drop rows whose key is null, '' or 'nan' (exact text), or whose date is null."""
    return df.where(valid_key(key, date))


def fed_cases(df: DataFrame, type_col: str = "type") -> DataFrame:
    """Keep eviction cases: type exactly 'FED' (case-sensitive, untrimmed)."""
    return df.where(q(type_col) == F.lit("FED"))


def drop_legacy_columns(df: DataFrame, names: list[str] = LEGACY_COLUMNS) -> DataFrame:
    """Drop the legacy columns that are present; absent ones are no error."""
    return df.drop(*[n for n in names if n in df.columns])


def fill_blanks(df: DataFrame) -> DataFrame:
    """Null string values become ''; other types are untouched."""
    return df.na.fill("")
