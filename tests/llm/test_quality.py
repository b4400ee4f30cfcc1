"""Counts, quality rules and line labels, on the documents and on texts made up for the tests."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa

from courtrecs.llm.arrow_text import text_slices
from courtrecs.llm.line_labels import LineModel, decode, judge_texts, judge_texts_job
from courtrecs.llm.quality_rules import learn_rules, quality_job, quality_scores
from courtrecs.llm.text_counts import Counted
from courtrecs.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = ["", None, " \n\t", "a b c a b c", "same\nsame\n \n \nsame", "Ünï | #x\r\nÜnï | #x", "w " * 30_000, "x\n" * 60]


def expected(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times, again = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            again |= {i, i + 1, i + 2}
    lines, seen = 0, set()
    for line in (text or "").split("\n"):
        if WORD.search(line):
            lines += line in seen
            seen.add(line)
    signs = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return len(words), sum(map(len, words)), signs, lines, len(again), failed


def test_counts_equal_brute_force(spark, sf001):
    rows = [(r.doc_id, r.text) for r in read_table(spark, sf001, "documents").limit(300).collect()]
    rows += [(-1 - i, t) for i, t in enumerate(ODD)]
    out = judge_texts(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 as n_words"), LineModel()).collect()
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in out}
    assert found == {i: expected(t) for i, t in rows}
    assert not any(r.kept and r.base_failed for r in out)


def test_empty_texts_at_any_place(spark):
    texts = ["some words here", "", None, "two\nlines\n"]
    orders = [[(i, texts[i]) for i in order] for order in permutations(range(len(texts)))]
    for rows in [*orders, [(0, ""), (1, None)], [(0, None)]]:
        column = pa.array([t for _, t in rows], pa.string())
        counted = [Counted(data, offsets).texts for _, data, offsets in text_slices(column)]
        assert np.concatenate([c["n_words"] for c in counted]).tolist() == [expected(t)[0] for _, t in rows]
    docs = spark.createDataFrame(orders[0] + [(9, "")], "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.n_words for r in judge_texts(docs, LineModel()).collect()} == {0: 3, 1: 0, 2: 0, 3: 2, 9: 0}


def test_decoding_finds_the_best_labels():
    random = np.random.default_rng(1)
    model = LineModel(np.array([1.0]), random.normal(size=(2, 2)))
    row = np.repeat(np.arange(6), [1, 5, 3, 7, 1, 4])
    score = random.normal(size=len(row))
    found = decode(model, score[:, None], row)
    for k in range(6):
        own = score[row == k]
        n = len(own)

        def value(labels):
            return own @ labels + sum(model.pairs[a, b] for a, b in zip(labels[:-1], labels[1:]))

        best = max((np.array([b >> i & 1 for i in range(n)]) for b in range(2**n)), key=value)
        assert found[row == k].tolist() == best.astype(bool).tolist()


def test_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = read_table(spark, tables, "labels")
    out = quality_job(spark, tables).where("held_out").join(labels, "doc_id").selectExpr("quality = predicted as right").collect()
    assert sum(r.right for r in out) >= 0.97 * len(out)
    verdicts = judge_texts_job(spark, tables).where("not base_failed").join(labels, "doc_id").groupBy("quality", "kept").count()
    found = {(r.quality, r.kept): r["count"] for r in verdicts.collect()}
    assert found[1, True] >= 0.98 * (found[1, True] + found.get((1, False), 0))
    assert found[0, False] >= 0.7 * (found[0, False] + found.get((0, True), 0))


def test_nothing_to_learn_from(spark):
    rules = learn_rules(spark.createDataFrame([], "text string, label double"))
    docs = spark.createDataFrame([(1, "x"), (None, None)], "doc_id long, text string")
    assert [r.score for r in quality_scores(docs, *rules).collect()] == [0.5, 0.5]
