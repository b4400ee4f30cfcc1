"""From raw documents to packed training sequences.

Each stage works on the documents that the one before has kept, written as
Parquet and read again, so a lost executor or a restart costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtrecs.llm.labels import LEARNING_ROWS, learning_rows
from courtrecs.llm.mixing import mix_sources
from courtrecs.llm.near_text import near_duplicates
from courtrecs.llm.packing import pack_documents
from courtrecs.llm.repeats import texts_without_repeats
from courtrecs.llm.toxicity import learn_lexicon, toxicity_score
from courtrecs.session import new_run_dir
from courtrecs.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score as toxic, by a lexicon learned from the labelled ones."""
    labels = read_table(spark, tables_dir, "labels")
    lexicon = learn_lexicon(learning_rows(docs, labels, "toxic", (5, 0), LEARNING_ROWS))
    return docs.where(toxicity_score(lexicon) < 0.5)


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with numbers in place of ids, and these in ``own_id``, so that rows which share an id are judged each by its text.

    Rows are numbered as they lie in the files of the stage before, so reading them again gives the same numbers.
    """
    return docs.withColumnRenamed("doc_id", "own_id").withColumn("doc_id", F.monotonically_increasing_id())


def with_own_ids(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.drop("doc_id").withColumnRenamed("own_id", "doc_id").select(columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the first one in the files of the stage before."""
    rows = number_rows(docs)
    dropped = near_duplicates(rows).where("not kept").select("doc_id")
    return with_own_ids(rows.join(dropped, "doc_id", "left_anti"), docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold too."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return with_own_ids(texts_without_repeats(number_rows(docs)), docs.columns).withColumn("n_chars", length)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources wants it, one row for each time."""
    times = mix_sources(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    taken = docs.join(times.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id")))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the documents; returns the packed pieces."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
