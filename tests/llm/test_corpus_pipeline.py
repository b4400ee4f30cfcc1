import corpus_pipeline
from courtrecs.tables import read_table


def test_each_stage_keeps_what_the_next_one_needs(spark, sf001, tmp_path):
    docs = read_table(spark, sf001, "documents")
    columns, counts = docs.schema, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, sf001)
        if name != "packing":
            assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in columns]
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        counts.append(docs.count())
    total, harmless, distinct, cut = counts[:4]
    assert total > harmless > distinct >= cut > 0.7 * total


def test_rows_with_nulls_pass_through(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(None, None, None, None, None), (1, "", "en", "a", 0), (2, "some words", None, None, 10)], schema)
    labels = spark.createDataFrame([(7, None, None)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.count() >= 3
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, spark.createDataFrame([], schema), str(tmp_path)).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_texts(spark, tmp_path):
    one, two = (" ".join(f"{w}{i}" for i in range(80)) for w in ("word", "other"))
    rows = [(1, one), (2, one), (2, two), (5, two + " end"), (2, one), (None, two)]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = sorted(r.text[:4] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect())
    assert kept == ["othe", "word"]
    cut = corpus_pipeline.cut_repeats(spark, docs.limit(3), "").collect()
    assert [(r.doc_id, r.text) for r in cut] == [(1, one), (2, two)]
