"""Mixing sources to target weights by weighted sampling without replacement.

Each document draws an exponential key, scaled by its quality weight; within a
source the smallest keys are taken until the source's budget is full. A source
whose target exceeds its size gives complete epochs first, and only the rest of
its target is sampled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtrecs.session import shared_root
from courtrecs.tables import read_table

WEIGHTS = (5, 2, 1)
MIX_PERCENT = 150
MOST_EPOCHS = 2

# Keys are summed in so many slices of a source, so that only one slice is ever put in order.
_SLICES = 4096
_WORD = r"[^\x20\x09-\x0D]+"


def quality_weight(text: Column, words: Column) -> Column:
    """1 for texts whose words have a usual length on average, a quarter for others: long runs of signs, single letters."""
    return F.when(F.try_divide(F.length(text), words).between(3, 14), 1.0).otherwise(0.25)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    The weights go round the sources in code-point order, null last. A share above
    the most epochs is cut to them, and the excess shared again by weight. In order of size
    for each weight, a source is cut if the share left over by those before it exceeds its limit.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (turn % len(WEIGHTS) + 1).cast("int"))
    sizes = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * MOST_EPOCHS)
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    left = F.sum("source_size").over(every) * MIX_PERCENT / 100 - F.coalesce(F.sum("limit").over(before), F.lit(0))
    share = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    sizes = sizes.withColumn("share", share)
    free = F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.col("share"))
    level = F.max(free).over(every)
    target = F.least(F.col("limit").cast("double"), F.coalesce(level * F.col("weight"), F.col("limit").cast("double")))
    return sizes.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Decide how often each row of ``docs(doc_id, source, text)`` enters the mix.

    Sizes are numbers of words, 0 for null and empty texts. Returns ``doc_id``,
    ``size``, ``source_size``, ``target`` (words wanted from the row's source),
    ``taken`` (words taken, repeats counted) and ``copies``. Documents are taken
    whole; the last one of a source if at least half of it fits. A null source is a source. The
    draw depends on ``seed`` and the doc_id alone, so reruns agree, and rows that
    repeat a doc_id draw the same key and are taken one by one.
    """
    shared_root(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = F.regexp_count(text, F.lit(_WORD)).cast("long")
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    # exp(-key) of the exponential key -ln(uniform) / weight; the largest come first.
    draw = F.pow(uniform, 1 / quality_weight(text, size))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size"), draw.alias("draw"))
    rows = rows.withColumn("slice", ((1 - F.col("draw")) * _SLICES).cast("int")).checkpoint()

    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("words")).checkpoint()
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")))
    # A source without words gives each of its documents once.
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(1))
    targets = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    # The slice in which a source's budget ends, and the words before it.
    order = Window.partitionBy("source").orderBy("slice")
    cuts = (
        slices.withColumn("before", F.sum("words").over(order) - F.col("words"))
        .withColumnRenamed("source", "of")
        .join(targets, F.col("of").eqNullSafe(F.col("source")))
        .where("before <= rest")
        .groupBy("source")
        .agg(F.max(F.struct("slice", "before")).alias("cut"), *(F.first(c).alias(c) for c in ("source_size", "target", "epochs", "rest")))
        .withColumnRenamed("source", "of")
    )
    found = rows.join(cuts, F.col("source").eqNullSafe(F.col("of")))
    within = Window.partitionBy("source").orderBy(F.desc("draw"), "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("cut.before") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2
    last = found.where("slice = cut.slice").withColumn("drawn", (middle <= F.col("rest")).cast("int"))
    others = found.where("slice <> cut.slice").withColumn("drawn", (F.col("slice") < F.col("cut.slice")).cast("int"))
    copies = (F.col("epochs") + F.col("drawn")).cast("long")
    copies = F.when(F.col("rest") > 0, copies).otherwise(F.col("epochs"))
    return last.union(others).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies")
    )


def mix_sources_job(spark, tables_dir: str) -> DataFrame:
    """Mix all documents: words wanted from each source, and words taken from each document."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
