"""Toxicity of texts by a weighted lexicon.

Texts are folded first, so that look-alike letters and digits written for
letters do not hide a word. An Aho-Corasick automaton finds every listed word in
one pass; listed phrases in which a word is harmless cancel it. The weights of
the words found, over the length of the text, give the score.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtrecs.llm.labels import LEARNING_ROWS, in_fold, learning_rows
from courtrecs.tables import read_table

# Characters written for a letter, and that letter: digits and signs, Cyrillic and Greek look-alikes.
LOOK_ALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
    "а": "a", "в": "b", "е": "e", "і": "i", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
    "у": "y", "х": "x", "ѕ": "s", "ј": "j", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "χ": "x",
    "l": "i",  # small L and I are written for each other, so both are read as I
}
_FOLD = str.maketrans(LOOK_ALIKES)

# Phrases in which a word that is often an insult is none.
HARMLESS_PHRASES = ("trash can", "trash bin", "clown fish", "scum line", "pond scum", "idiot proof")

# A word is listed if its evidence (twice the log likelihood ratio) is at least this.
LEAST_EVIDENCE = 30.0
MOST_WORDS = 5_000


def fold(text: str) -> str:
    return text.lower().translate(_FOLD)


@dataclass
class Lexicon:
    """Words with weights, harmless phrases, and the line from weighted share to log-odds."""

    words: dict[str, float] = field(default_factory=dict)
    harmless: Iterable[str] = HARMLESS_PHRASES
    slope: float = 1.0
    intercept: float = -2.0

    def automaton(self) -> ahocorasick.Automaton:
        machine = ahocorasick.Automaton()
        for word, weight in self.words.items():
            machine.add_word(word, (len(word), weight))
        for phrase in map(fold, self.harmless):
            inner = sum(self.words.get(word, 0.0) for word in phrase.split())
            if inner:
                machine.add_word(phrase, (len(phrase), -inner))
        machine.make_automaton()
        return machine


def weighted_share(text: str | None, machine: ahocorasick.Automaton) -> float:
    """Weights of the listed words in ``text`` for each thousand characters; a word counts where it stands alone."""
    if not text or not len(machine):
        return 0.0
    folded = fold(text)
    total, last = 0.0, len(folded) - 1
    for end, (size, weight) in machine.iter(folded):
        before = end - size
        if (before < 0 or not folded[before].isalnum()) and (end == last or not folded[end + 1].isalnum()):
            total += weight
    return max(0.0, total) * 1000 / len(text)


def share_column(lexicon: Lexicon, text: str | Column) -> Column:
    """The weighted share of each text, a batch at a time; other columns do not leave the JVM."""
    machines = []  # each worker builds the automaton once

    def shares(texts: pa.Array) -> pa.Array:
        if not machines:
            machines.append(lexicon.automaton())
        return pa.array([weighted_share(t, machines[0]) for t in texts.to_pylist()], pa.float64())

    shares.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(shares, "double")(text)


def _line(share: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly damped logistic regression of the label on log(1 + share)."""
    x = np.column_stack([np.log1p(share), np.ones(len(share))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag([0.01, 0.01])
        step = np.linalg.solve(curve, x.T @ (label - p) - 0.01 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def learn_lexicon(rows: DataFrame) -> Lexicon:
    """Learn words, weights and harmless phrases from ``rows(text, label)``, a bounded sample.

    A word counts once for each word that it follows, so that many copies of one
    text weigh as much as one. Without rows of both labels the lexicon is empty.
    """
    rows = rows.where("text is not null").checkpoint()
    letters = "".join(LOOK_ALIKES), "".join(LOOK_ALIKES.values())
    folded = F.translate(F.lower("text"), *letters)
    words = F.filter(F.split(folded, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    places = (
        rows.select("label", words.alias("words"))
        .select("label", F.explode(F.arrays_zip(F.concat(F.array(F.lit("")), "words").alias("before"), "words")).alias("p"))
        .select("label", F.col("p.before").alias("before"), F.col("p.words").alias("word"))
        .where("word is not null")
        .groupBy("word", "before")
        .agg(F.max("label").alias("toxic"), F.max(1 - F.col("label")).alias("clean"))
    )
    counts = places.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).checkpoint()
    toxic, clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic or not clean:
        return Lexicon()
    share, a, b = toxic / (toxic + clean), F.col("toxic"), F.col("clean")
    n = a + b
    evidence = 2 * (a * F.log(a / (n * share)) + F.when(b > 0, b * F.log(b / (n * (1 - share)))).otherwise(0.0))
    weight = F.log((a + 0.5) / (toxic + 1)) - F.log((b + 0.5) / (clean + 1))
    listed = counts.where((a > 0) & (a / n > share)).select("word", weight.alias("weight"), evidence.alias("evidence"))
    listed = listed.where((F.col("evidence") >= LEAST_EVIDENCE) & (F.col("weight") >= 2))
    chosen = {r.word: r.weight for r in listed.orderBy(F.desc("evidence"), "word").limit(MOST_WORDS).collect()}
    lexicon = Lexicon(chosen)
    shares = rows.select("label", share_column(lexicon, "text").alias("share")).toPandas()
    lexicon.slope, lexicon.intercept = _line(shares["share"].to_numpy(), shares["label"].to_numpy())
    return lexicon


def toxicity_score(lexicon: Lexicon, text: str | Column = "text") -> Column:
    """Score whole texts for toxicity, from 0 to 1.

    Null and empty texts hold no listed word and get the score of a clean text.
    Each row is scored by its text alone.
    """
    share = share_column(lexicon, text)
    return 1 / (1 + F.exp(-(lexicon.slope * F.log1p(share) + lexicon.intercept)))


def toxicity_job(spark, tables_dir: str, learning: int = LEARNING_ROWS) -> DataFrame:
    """Score all documents for toxicity, learning from labelled rows outside the held-out fifth."""
    docs, held_out = read_table(spark, tables_dir, "documents"), (5, 0)
    lexicon = learn_lexicon(learning_rows(docs, read_table(spark, tables_dir, "labels"), "toxic", held_out, learning))
    return docs.select("doc_id", toxicity_score(lexicon).alias("score")).select(
        "doc_id",
        in_fold(F.col("doc_id"), *held_out).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
