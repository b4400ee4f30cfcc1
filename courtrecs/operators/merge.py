"""Upserting case rows into the one-row-per-case table.

Each column of a case independently takes its value from the last row, in a
given order, among the rows where that column is not null; '' is a value and
overwrites. A case's row can therefore mix values of different source rows,
and hand-kept notes survive because new rows carry no value for them.

The reduction is a two-level aggregation: first per (case, date), then per
case. Both levels aggregate partially before their shuffle, so a case key that
holds a large share of all rows is combined map-side instead of landing whole
in one task, and the hearing count at the winning date falls out of the first
level without a window or a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtrecs import schemas
from courtrecs.operators.cleaning import lowercase_headers, q, valid_case_keys

SIDE = "_side"


def ordered_value(value: Column, order: list[Column]) -> Column:
    """A comparable (order..., value) struct, null when the value is null."""
    fields = [o.alias(f"o{i}") for i, o in enumerate(order)] + [value.alias("v")]
    return F.when(value.isNotNull(), F.struct(*fields))


def latest_values(
    rows: DataFrame,
    columns: list[str],
    order: list[Column],
    key: str = "case_number",
    date: str = "date",
    count_column: str | None = "num_hearings",
) -> DataFrame:
    """One row per ``key``: each column's last non-null value by ``order`` then value.

    ``order`` must start with ``date``. When ``count_column`` is set it holds the
    number of input rows having the key and the winning (latest) date.
    """
    value_cols = [c for c in columns if c not in (key, date, count_column)]
    per_date = rows.groupBy(q(key).alias(key), q(date).alias(date)).agg(
        *[F.max(ordered_value(q(c), order)).alias(f"_m{i}") for i, c in enumerate(value_cols)],
        F.count(F.lit(1)).alias("_n"),
    )
    out = per_date.groupBy(key).agg(
        F.max(date).alias(date),
        *[F.max(f"_m{i}")["v"].alias(c) for i, c in enumerate(value_cols)],
        F.max_by("_n", date).alias("_n"),
    )
    if count_column is not None and count_column not in columns:
        columns = [*columns, count_column]
    select = [F.col("_n").cast("bigint").alias(c) if c == count_column else q(c) for c in columns]
    return out.select(*select)


def _output_order(stored_cols: list[str], batch_cols: list[str]) -> list[str]:
    cols = [c for c in schemas.CASE_COLUMNS if c in stored_cols or c in batch_cols]
    cols += [c for c in stored_cols if c not in cols]
    cols += [c for c in batch_cols if c not in cols]
    return cols


def notes_columns(stored: DataFrame, batch: DataFrame) -> list[str]:
    """Stored columns that the batch lacks: hand-kept notes."""
    batch_cols = {c.lower() for c in batch.columns}
    return [c for c in (s.lower() for s in stored.columns) if c not in batch_cols]


def merge_batch(
    stored: DataFrame,
    batch: DataFrame | None,
    tiebreak: list[str] | None = None,
) -> DataFrame:
    """Upsert ``batch`` into ``stored`` (both typed case tables).

    Names are lower-cased on both sides and rows without a valid key or date are
    dropped. Order: date, scraped_on (nulls first), side (stored before batch),
    then the ``tiebreak`` columns, then the value. ``num_hearings`` is recounted
    over both sides at each case's output date. Cases only in the store are kept;
    an empty or missing batch reduces the store alone.
    """
    tiebreak = list(tiebreak or [])
    s = valid_case_keys(lowercase_headers(stored)).withColumn(SIDE, F.lit(0))
    if batch is None:
        union = s
        columns = _output_order(s.columns, [])
    else:
        b = valid_case_keys(lowercase_headers(batch)).withColumn(SIDE, F.lit(1))
        union = s.unionByName(b, allowMissingColumns=True)
        columns = _output_order(s.columns, b.columns)
    columns = [c for c in columns if c != SIDE and c not in tiebreak]
    if "num_hearings" not in columns:
        columns.append("num_hearings")
    order = [F.col("date"), F.col("scraped_on"), F.col(SIDE)] + [q(t) for t in tiebreak]
    return latest_values(union, columns, order)


def split_notes(stored: DataFrame, batch_columns: list[str] = schemas.CASE_COLUMNS) -> DataFrame:
    """Case number plus the stored columns the batch schema lacks, for valid keys."""
    df = valid_case_keys(lowercase_headers(stored))
    notes = [c for c in df.columns if c not in batch_columns]
    return df.select("case_number", *[q(c) for c in notes])
