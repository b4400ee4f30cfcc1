"""Text quality by a sparse ensemble of rules.

Shallow trees over text statistics give conjunctive rules, one for each path; a
logistic regression with a lasso penalty keeps a few of them. What is left is a
Spark column: a weighted sum of comparisons.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtrecs.llm.arrow_text import set_batches
from courtrecs.llm.labels import LEARNING_ROWS, in_fold, learning_rows
from courtrecs.llm.text_counts import count_texts
from courtrecs.tables import read_table

TREES, DEPTH, PENALTY = 12, 3, 0.002

Rule = tuple[tuple[str, bool, float], ...]  # (statistic, whether at most, bound), all of which must hold


def statistics() -> dict[str, Column]:
    """Statistics by name, from the counts of a text; 0 where there is nothing to divide by."""
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))
    return {
        "words": F.log1p(F.col("n_words").cast("double")),
        "word_length": share("word_chars", "n_words"),
        "symbol_share": share("n_symbols", "word_chars"),
        "upper_share": share("n_upper", "word_chars"),
        "digit_share": share("n_digits", "word_chars"),
        "repeated_line_share": share("n_dup_lines", "n_lines"),
        "distinct_word_share": share("n_distinct_words", "n_words"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
    }


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """Every path of the trees in a model's printed form, from the root to each node below it."""
    rules, path = {}, []
    for line in description.splitlines():
        found = re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth]
            path.append((depth, (names[int(found[3])], found[4] == "<=", float(found[5]))))
            rules[tuple(sorted({p[1] for p in path}))] = None
        elif "Tree" in line:
            path = []
    return list(rules)


def holds(rule: Rule) -> Column:
    terms = [F.col(name) <= bound if at_most else F.col(name) > bound for name, at_most, bound in rule]
    return reduce(lambda a, b: a & b, terms).cast("double")


def learn_rules(rows: DataFrame) -> tuple[dict[Rule, float], float]:
    """Weights of the rules kept, and the intercept, from ``rows(text, label)``.

    Without rows of both labels no rule is kept and every text scores one half.
    """
    names = list(statistics())
    measured = count_texts(rows, "label").select("label", *(c.alias(n) for n, c in statistics().items())).checkpoint()
    if measured.select("label").distinct().count() < 2:
        return {}, 0.0
    table = VectorAssembler(inputCols=names, outputCol="features").transform(measured)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=1).fit(table)
    rules = tree_rules(forest.toDebugString, names)
    table = measured.select("label", array_to_vector(F.array(*map(holds, rules))).alias("features")).checkpoint()
    line = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60).fit(table)
    return {r: float(w) for r, w in zip(rules, line.coefficients) if w}, float(line.intercept)


def quality_scores(docs: DataFrame, rules: dict[Rule, float], intercept: float) -> DataFrame:
    """``(doc_id, score)`` for each row of ``docs(doc_id, text)``, from 0 (junk) to 1.

    Whole texts are measured; null and empty texts have no words, and the rules
    judge them like any other. Other columns are ignored, and rows that repeat or lack a doc_id are scored one by one.
    """
    set_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    measured = count_texts(texts, "doc_id").select("doc_id", *(c.alias(n) for n, c in statistics().items()))
    odds = reduce(lambda total, r: total + holds(r) * rules[r], rules, F.lit(intercept))
    return measured.select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"))


def quality_job(spark, tables_dir: str, learning: int = LEARNING_ROWS) -> DataFrame:
    """Score all documents for quality, learning from labelled rows outside the held-out quarter."""
    docs, held_out = read_table(spark, tables_dir, "documents"), (4, 2)
    rules = learn_rules(learning_rows(docs, read_table(spark, tables_dir, "labels"), "quality", held_out, learning))
    return quality_scores(docs, *rules).select(
        "doc_id",
        in_fold(F.col("doc_id"), *held_out).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )
