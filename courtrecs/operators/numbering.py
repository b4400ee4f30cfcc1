"""Contiguous row numbers in a global order without a single-partition window.

The rows are range-partitioned and sorted on the order columns, each row gets
its index inside its partition, and a per-partition offset (a table with one
row per partition, so its size is bounded by the partition count) turns that
into a global 1-based number. The sorted rows are checkpointed to the shared
checkpoint folder first, so the counts and the numbering read the very same
partitions even if an executor is lost and a stage is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtrecs.session import shared_root

_LOCAL_BITS = 33  # monotonically_increasing_id puts the partition id above bit 33


def global_row_number(
    df: DataFrame,
    order: list[Column],
    name: str = "row_no",
    partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``name``: the 1-based position of each row in ``order``."""
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    with_id = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    with_id = with_id.withColumns(
        {
            "_pid": F.shiftright(F.col("_mid"), _LOCAL_BITS),
            "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    )
    counts = with_id.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    numbered = with_id.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_offset") + F.col("_local") + 1)
    return numbered.drop("_mid", "_pid", "_local", "_offset")
