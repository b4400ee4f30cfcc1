"""Snapshots: atomic switch, restart after an interruption, CSV backup round trip."""

import datetime as dt

from pyspark.sql import functions as F

from courtrecs import schemas
from courtrecs.operators import merge
from courtrecs.plans import page_jobs, publish, publish_jobs, store_jobs
from courtrecs.sources import store


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_interrupted_snapshot_is_ignored_and_rerun_is_exact(spark, sf0001, tmp_path):
    root = str(tmp_path / "pub")
    initial = store_jobs.case_table_scan(spark, sf0001)
    batch = page_jobs.pages_to_cases(spark, sf0001)
    # A stopped run: all_cases written, no totals and no marker.
    merge.merge_batch(initial, batch).write.parquet(f"{store.snapshot_dir(root, '00000000000000000000-dead')}/all_cases")
    assert publish.published_table(spark, root, "all_cases") is None
    first = publish.publish_batch(spark, root, batch, "b1", initial)
    again = publish.publish_batch(spark, root, batch, "b1", initial)
    want = merge.merge_batch(initial, batch)
    assert _sorted(first) == _sorted(want) == _sorted(again)
    weekly = publish.published_table(spark, root, "weekly_totals")
    fed = first.where(F.col("type") == "FED").count()
    assert weekly.agg(F.sum("num_fed_hearings")).first()[0] == fed


def test_published_order_and_snapshot_isolation(spark, sf0001, tmp_path):
    root = str(tmp_path / "tables")
    cases = store_jobs.latest_per_case(spark, sf0001)
    first = store.write_snapshot(spark, root, {"all_cases": cases})
    second = store.write_snapshot(spark, root, {"all_cases": cases.limit(5)})
    assert store.current_snapshot(spark, root) == second
    assert store.read_snapshot_table(spark, root, "all_cases", first).count() == cases.count()
    out = publish_jobs.publish_tables(spark, sf0001, str(tmp_path / "p2")).collect()
    keys = [(r.date, r.case_number) for r in out]
    assert keys == sorted(keys)


def test_new_pages_are_published_into_a_used_root(spark, sf0001, tmp_path):
    root, half = str(tmp_path / "pub"), str(tmp_path / "half")
    for name in ("docket_pages", "case_pages", "stored_cases"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        (table if name == "stored_cases" else table.where("page_id % 2 = 0")).write.parquet(f"{half}/{name}.parquet")
    publish_jobs.publish_tables(spark, half, root).count()
    first = store.current_snapshot(spark, root)
    published = publish_jobs.publish_tables(spark, sf0001, root)
    assert store.current_snapshot(spark, root) != first
    cases = {r.case_number for r in page_jobs.pages_to_cases(spark, sf0001).collect()}
    assert cases - {None, "", "nan"} <= {r.case_number for r in published.collect()}
    assert _sorted(store.read_snapshot_table(spark, root, "all_cases")) == _sorted(published)
    publish_jobs.publish_tables(spark, sf0001, root)
    assert len(store.complete_snapshots(spark, root)) == 2


def _case(number, day, notes=None, **values):
    columns = dict.fromkeys(schemas.CASE_COLUMNS + schemas.STORE_NOTES_COLUMNS)
    return columns | {"case_number": number, "date": dt.date(2020, 3, day), "type": "FED", "notes": notes} | values


def _cases(spark, *rows):
    schema = schemas.case_schema(schemas.STORE_NOTES_COLUMNS)
    return spark.createDataFrame([tuple(r[f.name] for f in schema) for r in rows], schema)


def test_a_used_root_follows_its_inputs(spark, tmp_path):
    root = str(tmp_path / "pub")
    export = _cases(spark, _case("A", 1, "call back"), _case("B", 1))
    one, two = (_cases(spark, r).select(*schemas.CASE_COLUMNS) for r in (_case("A", 2), _case("C", 3)))

    def published(batch, name, stored):
        return [(r.case_number, r.date.day, r.num_hearings, r.notes) for r in publish.publish_batch(spark, root, batch, name, stored).collect()]

    assert published(one, "one", export) == [("B", 1, 1, None), ("A", 2, 1, "call back")]
    both = [("B", 1, 1, None), ("A", 2, 1, "call back"), ("C", 3, 1, None)]
    assert published(two, "two", export) == both
    assert published(one, "one", export) == both  # held already, and nothing published since is lost
    noted = _cases(spark, _case("A", 1, "moved out"), _case("B", 1, "called"))
    assert published(one, "one", noted) == [("B", 1, 1, "called"), ("A", 2, 1, "moved out")]
    # An overwritten case table has no totals; the last ones stay readable, and the next batch builds on the new table.
    store.write_snapshot(spark, root, {"all_cases": _cases(spark, _case("D", 4))})
    assert publish.published_table(spark, root, "weekly_totals").agg(F.sum("num_fed_hearings")).first()[0] == 2
    assert published(two, "two", noted) == [("C", 3, 1, None), ("D", 4, 1, None)]
