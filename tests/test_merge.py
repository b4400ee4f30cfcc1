"""The upsert: per-column latest non-null values, notes kept, hearing recount."""

import datetime as dt

from pyspark.sql import functions as F

from courtrecs import schemas
from courtrecs.operators import merge

D = dt.date.fromisoformat


def _typed(spark, rows, notes):
    schema = schemas.case_schema(["notes"] if notes else [])
    full = []
    for r in rows:
        base = dict.fromkeys(schema.fieldNames())
        base.update(r)
        full.append(tuple(base[c] for c in schema.fieldNames()))
    return spark.createDataFrame(full, schema)


# Stored and batch rows made up for the test.
STORED = [
    {"case_number": "A", "date": D("2020-09-01"), "scraped_on": D("2020-09-01"), "plaintiff_attorney": "X", "notes": "called"},
    {"case_number": "B", "date": D("2020-09-01"), "scraped_on": D("2020-09-01"), "plaintiff_attorney": "X"},
    {"case_number": "C", "date": D("2020-09-15"), "scraped_on": D("2020-09-01"), "plaintiff_attorney": "X", "notes": "visited"},
    {"case_number": "nan", "date": D("2020-09-01"), "scraped_on": D("2020-09-01"), "plaintiff_attorney": "X"},
]
BATCH = [
    {"case_number": "A", "date": D("2020-09-08"), "scraped_on": D("2020-09-08"), "plaintiff_attorney": None},
    {"case_number": "B", "date": D("2020-09-01"), "scraped_on": D("2020-09-01"), "plaintiff_attorney": ""},
    {"case_number": "C", "date": D("2020-09-01"), "scraped_on": D("2020-09-20"), "plaintiff_attorney": "Y"},
    {"case_number": "D", "date": D("2020-09-08"), "scraped_on": D("2020-09-08"), "plaintiff_attorney": "Y"},
    {"case_number": None, "date": D("2020-09-08"), "scraped_on": D("2020-09-08"), "plaintiff_attorney": "Y"},
]


def test_merge_table(spark):
    out = merge.merge_batch(_typed(spark, STORED, True), _typed(spark, BATCH, False))
    got = {r.case_number: (r.date.isoformat(), r.plaintiff_attorney, r.num_hearings, r.notes) for r in out.collect()}
    assert got == {
        "A": ("2020-09-08", "X", 1, "called"),
        "B": ("2020-09-01", "", 2, None),
        "C": ("2020-09-15", "X", 1, "visited"),
        "D": ("2020-09-08", "Y", 1, None),
    }
    assert out.columns[: len(schemas.CASE_COLUMNS)] == schemas.CASE_COLUMNS and out.columns[-1] == "notes"


def test_empty_batch_keeps_every_case_and_ignores_partitioning(spark):
    stored = _typed(spark, STORED, True)
    empty = _typed(spark, [], False)
    a = sorted(map(tuple, merge.merge_batch(stored, empty).collect()))
    b = sorted(map(tuple, merge.merge_batch(stored.repartition(3, "notes"), None).collect()))
    assert a == b and {r[0] for r in a} == {"A", "B", "C"}


def test_merge_on_real_store_has_unique_keys_and_is_idempotent(spark, sf0001):
    from courtrecs.plans import page_jobs, store_jobs

    stored = store_jobs.case_table_scan(spark, sf0001)
    batch = page_jobs.pages_to_cases(spark, sf0001)
    once = merge.merge_batch(stored, batch).cache()
    assert once.groupBy("case_number").count().where(F.col("count") > 1).count() == 0
    twice = merge.merge_batch(once, batch)
    cols = [c for c in once.columns if c != "num_hearings"]
    assert sorted(map(tuple, once.select(cols).collect()), key=repr) == sorted(map(tuple, twice.select(cols).collect()), key=repr)
    notes = stored.where(F.col("notes") != "").select("case_number").distinct().count()
    assert once.where(F.col("notes") != "").select("case_number").distinct().count() <= notes


def test_merge_plan_stays_in_the_jvm(spark, sf0001):
    from courtrecs.plans import store_jobs

    plan = store_jobs.latest_per_case(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
