"""Content and boilerplate lines by a linear-chain conditional random field.

Each line has a few features, and neighbouring lines tend to be alike. Viterbi
decoding finds the most likely labels of all lines of a text together; a text is
kept if enough of its words stand in content lines.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtrecs.llm.arrow_text import set_batches, text_slices
from courtrecs.llm.labels import learning_rows
from courtrecs.llm.text_counts import Counted
from courtrecs.tables import read_table

CONTENT_SHARE = 0.5
LEARNING_TEXTS = 2_000
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50
_ROUNDS, _RATE, _DAMPING = 150, 0.3, 1e-3


def line_features(counted: Counted) -> np.ndarray:
    """One row for each line: a constant, length, and the shares of signs, capitals, digits and repetition."""
    chars, n = np.maximum(1, counted.line_bytes["word_chars"]), np.maximum(1, counted.line_words)
    columns = [
        np.ones(len(n)),
        np.log1p(counted.line_words) / 4,
        np.minimum(1.0, 4 * counted.line_bytes["n_symbols"] / chars),
        np.minimum(1.0, 2 * counted.line_bytes["n_upper"] / chars),
        np.minimum(1.0, 2 * counted.line_bytes["n_digits"] / chars),
        counted.line_repeats / n,
        counted.line_repeated.astype(float),
        np.minimum(2.0, chars / n / 10),
    ]
    return np.column_stack(columns)


@dataclass
class LineModel:
    """Weight of each feature for content, and of each pair of neighbouring labels (0 boilerplate, 1 content)."""

    features: np.ndarray = field(default_factory=lambda: np.array([2.0, 0.0, -4.0, -2.0, -2.0, -4.0, -2.0, 0.0]))
    pairs: np.ndarray = field(default_factory=lambda: np.eye(2))


def _by_place(row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines in order of their place in the text, those of longer texts first, and the offset of each place.

    The texts that have a place are then a prefix of those that have the one before.
    """
    first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
    sizes = np.diff(first, append=len(row))
    place = np.arange(len(row)) - np.repeat(first, sizes)
    order = np.lexsort((np.repeat(-sizes, sizes), place))
    return order, np.searchsorted(place[order], np.arange(place.max() + 2))


def decode(model: LineModel, features: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The most likely label of every line; ``row`` says to which text it belongs, in order."""
    if not len(row):
        return np.zeros(0, bool)
    order, cuts = _by_place(row)
    score = np.column_stack([np.zeros(len(row)), (features @ model.features)[order]])
    came = np.zeros((len(row), 2), dtype=np.int8)
    for a, b, c in zip(cuts[:-2], cuts[1:-1], cuts[2:]):
        ways = score[a : a + c - b, :, None] + model.pairs
        came[b:c] = ways.argmax(axis=1)
        score[b:c] += ways.max(axis=1)
    label = score.argmax(axis=1)
    for a, b, c in zip(cuts[-3::-1], cuts[-2:0:-1], cuts[:1:-1]):
        label[a : a + c - b] = came[np.arange(b, c), label[b:c]]
    out = np.empty(len(row), bool)
    out[order] = label == 1
    return out


def fit(features: np.ndarray, row: np.ndarray, label: np.ndarray) -> LineModel:
    """Maximise the likelihood of the labels given the lines, by gradient ascent with forward and backward passes."""
    order, cuts = _by_place(row)
    features, label = features[order], label[order].astype(int)
    texts = cuts[1]
    model = LineModel(np.zeros(features.shape[1]), np.zeros((2, 2)))
    steps = list(zip(cuts[:-2], cuts[1:-1], cuts[2:]))
    seen = np.zeros((2, 2))
    for a, b, c in steps:
        np.add.at(seen, (label[a : a + c - b], label[b:c]), 1)
    speed = [np.zeros_like(model.features), np.zeros_like(model.pairs)]
    for _ in range(_ROUNDS):
        own = np.exp(np.column_stack([np.zeros(len(label)), np.clip(features @ model.features, -30, 30)]))
        pair = np.exp(model.pairs)
        ahead, back = own / own.sum(axis=1, keepdims=True), np.ones_like(own)
        for a, b, c in steps:
            ahead[b:c] = (ahead[a : a + c - b] @ pair) * own[b:c]
            ahead[b:c] /= ahead[b:c].sum(axis=1, keepdims=True)
        expected = np.zeros((2, 2))
        for a, b, c in reversed(steps):
            coming = own[b:c] * back[b:c]
            both = ahead[a : a + c - b, :, None] * pair * coming[:, None, :]
            expected += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            back[a : a + c - b] = coming @ pair.T
            back[a : a + c - b] /= back[a : a + c - b].sum(axis=1, keepdims=True)
        chance = ahead * back
        chance = chance[:, 1] / chance.sum(axis=1)
        gradients = (features.T @ (label - chance), seen - expected)
        for k, (weights, gradient) in enumerate(zip((model.features, model.pairs), gradients)):
            speed[k] = 0.9 * speed[k] + gradient / len(label) - _DAMPING * weights
            weights += _RATE * speed[k]
    return model if texts else LineModel()


def _lines(batches):
    """Features of all lines of the learning texts, packed by text."""
    for batch in batches:
        label, packed = batch.column("label").to_pylist(), []
        for _, data, offsets in text_slices(batch.column("text")):
            counted = Counted(data, offsets)
            found, row = line_features(counted), counted.line_row
            packed += [found[row == k].tobytes() for k in range(len(offsets) - 1)]
        yield pa.RecordBatch.from_arrays([pa.array(label, pa.float64()), pa.array(packed, pa.binary())], ["label", "lines"])


def learn_lines(rows: DataFrame) -> LineModel:
    """Fit the field to ``rows(text, label)``, a bounded sample: lines of good texts are content, those of junk are not.

    Without texts of both labels the default weights are returned.
    """
    found = rows.mapInArrow(_lines, "label double, lines binary").where("length(lines) > 0").toPandas()
    if found["label"].nunique() < 2:
        return LineModel()
    width = len(LineModel().features)
    lines = [np.frombuffer(x).reshape(-1, width) for x in found["lines"]]
    sizes = [len(x) for x in lines]
    return fit(np.concatenate(lines), np.repeat(np.arange(len(lines)), sizes), np.repeat(found["label"].to_numpy(), sizes))


_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_words"]


def _judge(model: LineModel):
    def run(batches):
        for batch in batches:
            parts = []
            for _, data, offsets in text_slices(batch.column("text")):
                counted = Counted(data, offsets)
                content = decode(model, line_features(counted), counted.line_row)
                own = np.bincount(counted.line_row, counted.line_words * content, len(offsets) - 1)
                parts.append(counted.texts | {"content_words": own})
            if parts:
                counts = [pa.array(np.concatenate([p[c] for p in parts]).astype(np.int64)) for c in _COLUMNS]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts], ["doc_id", *_COLUMNS])

    return run


def judge_texts(docs: DataFrame, model: LineModel) -> DataFrame:
    """Counts and verdict for each row of ``docs(doc_id, text)``.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in three-word runs that occur again),
    ``content_words``, ``base_failed`` (too few words or too much repetition) and
    ``kept``. Null and empty texts have no words and fail. Rows are judged one by one,
    also where a doc_id is null or repeated; other columns are ignored.
    """
    set_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    counts = texts.mapInArrow(_judge(model), "doc_id long, " + ", ".join(f"{c} long" for c in _COLUMNS))
    few, repeated = F.col("n_words") < LEAST_WORDS, 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    counts = counts.withColumn("base_failed", few | repeated)
    return counts.withColumn("kept", ~F.col("base_failed") & (F.col("content_words") >= CONTENT_SHARE * F.col("n_words")))


def judge_texts_job(spark, tables_dir: str) -> DataFrame:
    """Judge all documents, with a line model learned from labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    rows = learning_rows(docs, read_table(spark, tables_dir, "labels"), "quality", (4, 2), LEARNING_TEXTS)
    return judge_texts(docs, learn_lines(rows))
