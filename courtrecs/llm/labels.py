"""Labelled documents to learn from: a bounded sample of the rows outside a held-out fold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNING_ROWS = 20_000


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id's decimal text leaves ``fold`` when divided by ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def learning_rows(docs: DataFrame, labels: DataFrame, label: str, held_out: tuple[int, int], rows: int) -> DataFrame:
    """``(text, label)`` of at most ``rows`` labelled documents that are not held out.

    The sample is fixed by a hash of the ids and holds at most ``rows`` pairs of
    an id and a label, which is why it may be broadcast.
    """
    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("double").alias("label"))
    known = known.where(F.col("label").isin(0.0, 1.0) & ~in_fold(F.col("labelled_id"), *held_out))
    known = known.dropDuplicates(["labelled_id"]).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(rows)
    return docs.join(F.broadcast(known), docs.doc_id == known.labelled_id).select("text", "label")
