import pytest
from pyspark.sql import functions as F

from courtrecs.llm.toxicity import Lexicon, fold, learn_lexicon, toxicity_job, toxicity_score, weighted_share
from courtrecs.tables import read_table

LEXICON = Lexicon({fold("blockhead"): 2.0, fold("trash"): 3.0}, slope=2.0, intercept=-3.0)


@pytest.mark.parametrize(
    "text, weight",
    [
        ("You blockhead!", 2.0),
        ("You BL0CKHEAD, you tr4sh", 5.0),
        ("You вlосkheаd", 2.0),  # with Cyrillic letters
        ("blockheads", 0.0),
        ("take out the trash can", 0.0),
        ("trash can trash", 3.0),
        ("", 0.0),
        (None, 0.0),
    ],
)
def test_listed_words_after_folding(text, weight):
    expected = weight * 1000 / len(text) if text else 0.0
    assert weighted_share(text, LEXICON.automaton()) == pytest.approx(expected)


def test_odd_rows_get_scores(spark):
    rows = [(1, "blockhead " * 3), (None, "x"), (2, None), (2, ""), (3, "fine words " * 200_000 + "trash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("other"))
    out = docs.select("doc_id", toxicity_score(LEXICON).alias("score")).collect()
    assert sorted((r.doc_id or 0) for r in out) == [0, 1, 2, 2, 3]
    assert {r.doc_id: r.score > 0.5 for r in out} == {1: True, None: False, 2: False, 3: False}


def test_nothing_to_learn_from_gives_an_empty_lexicon(spark):
    assert not learn_lexicon(spark.createDataFrame([("some text", 0.0)], "text string, label double")).words
    assert not learn_lexicon(spark.createDataFrame([], "text string, label double")).words


def test_copies_do_not_make_their_words_toxic(spark):
    """Invented texts: an insult in many texts, and one toxic text with a hundred copies."""
    rows = [(f"word{i} blockhead word{i + 1}", 1.0) for i in range(60)] + [("strange blockhead copied words", 1.0)] * 100
    rows += [(f"word{i} friendly word{i + 2}", 0.0) for i in range(600)]
    learned = learn_lexicon(spark.createDataFrame(rows, "text string, label double"))
    assert set(learned.words) == {fold("blockhead")}


def test_held_out_documents_with_listed_words(spark, data_root):
    """The listed insults of the English documents are found in the held-out fold, and clean documents are left."""
    tables = f"{data_root}/sf0.1"
    labels = read_table(spark, tables, "labels").join(read_table(spark, tables, "documents").select("doc_id", "lang"), "doc_id")
    out = toxicity_job(spark, tables).where("held_out").join(labels.where("lang = 'en'"), "doc_id")
    found = {(r.toxic, r.predicted): r["count"] for r in out.groupBy("toxic", "predicted").count().collect()}
    assert found[1, 1] >= 0.85 * (found[1, 1] + found.get((1, 0), 0))
    assert found.get((0, 1), 0) <= 0.005 * found[0, 0]
