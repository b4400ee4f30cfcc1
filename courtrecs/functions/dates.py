"""Dates, calendar parts, stored flag and number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats of free-form legacy date text, tried in order (month before day).
LEGACY_DATE_FORMATS = [
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "M/d/yyyy",
    "M/d/yyyy h:mm a",
    "M/d/yyyy h:mm:ss a",
    "M/d/yyyy H:mm",
    "M/d/yyyy H:mm:ss",
    "M/d/yy",
]

# Formats of dates in the exported store.
STORE_DATE_FORMATS = ["yyyy-MM-dd", "M/d/yyyy"]


def parse_date(text: Column, formats: list[str] = LEGACY_DATE_FORMATS) -> Column:
    """Trimmed text read with the first matching format; time parts dropped; else null."""
    trimmed = F.trim(text)
    return F.coalesce(*[F.try_to_timestamp(trimmed, F.lit(f)) for f in formats]).cast("date")


def canonical_date(text: Column) -> Column:
    return parse_date(text, LEGACY_DATE_FORMATS)


def store_date(text: Column) -> Column:
    return parse_date(text, STORE_DATE_FORMATS)


def parse_flag(text: Column) -> Column:
    """'true' / 'false' in any case, after trimming; anything else is null."""
    t = F.lower(F.trim(text))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def parse_int_text(text: Column, allow_point_zero: bool = True, type_: str = "int") -> Column:
    """Integer text (optionally with a trailing '.0'), trimmed, else null."""
    pattern = r"^([+-]?\d+)(\.0)?$" if allow_point_zero else r"^([+-]?\d+)$"
    t = F.trim(text)
    return F.when(t.rlike(pattern), F.regexp_extract(t, pattern, 1).try_cast(type_))


def week_start(date: Column) -> Column:
    """The Monday on or before ``date``."""
    return F.trunc(date, "week")


def calendar_parts(date: Column) -> tuple[Column, Column, Column]:
    """Calendar year, calendar month and ISO-8601 week number."""
    return F.year(date), F.month(date), F.weekofyear(date)
