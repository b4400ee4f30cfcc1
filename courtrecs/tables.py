"""Reading the landed input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtrecs.session import apply_settings

INPUT_TABLES = (
    "case_pages",
    "docket_pages",
    "stored_cases",
    "backup_records",
    "sheet_rows",
    "county_pages",
    "terminal_pages",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one landed table; Catalyst prunes columns and pushes filters into the scan."""
    apply_settings(spark)
    return spark.read.parquet(table_path(tables_dir, name))
