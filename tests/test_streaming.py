"""Streams give the batch result in any split, and survive a stop and restart."""

import pyarrow.parquet as pq

from courtrecs.functions.history import evicted_flag, parse_history
from courtrecs.operators import merge
from courtrecs.plans import page_jobs, store_jobs
from courtrecs.streaming import page_streams


def _split(src, folder, name, parts):
    table = pq.read_table(src)
    # Arrival order reversed, and the table cut into several files.
    table = table.take(list(range(table.num_rows - 1, -1, -1)))
    step = max(1, table.num_rows // parts + 1)
    for i in range(0, table.num_rows, step):
        pq.write_table(table.slice(i, step), f"{folder}/{name}_{i:06d}.parquet")


def test_docket_stream_with_restart(spark, sf0001, tmp_path):
    src = tmp_path / "land"
    src.mkdir()
    _split(f"{sf0001}/docket_pages.parquet", src, "docket_pages", 4)
    schema = spark.read.parquet(f"{sf0001}/docket_pages.parquet").schema
    state = str(tmp_path / "state")
    page_streams.stream_docket_entries(spark, page_streams.page_stream(spark, str(src), "docket_pages", schema, 1), state, stop_after=2)
    page_streams.stream_docket_entries(spark, page_streams.page_stream(spark, str(src), "docket_pages", schema, 1), state)
    got = sorted(map(tuple, page_streams.docket_entries(spark, state).collect()))
    want = sorted(map(tuple, page_jobs.distinct_docket(spark, sf0001).collect()))
    assert got == want


def test_case_page_upsert_stream_equals_one_merge(spark, sf0001, tmp_path):
    src = tmp_path / "land"
    src.mkdir()
    _split(f"{sf0001}/case_pages.parquet", src, "case_pages", 3)
    schema = spark.read.parquet(f"{sf0001}/case_pages.parquet").schema
    state = str(tmp_path / "state")
    page_streams.stream_case_fetches(spark, page_streams.page_stream(spark, str(src), "case_pages", schema, 1), state, stop_after=1)
    page_streams.stream_case_fetches(spark, page_streams.page_stream(spark, str(src), "case_pages", schema, 1), state)
    got, _ = page_streams.upserted_store(spark, sf0001, state)
    want = merge.merge_batch(store_jobs.case_table_scan(spark, sf0001), page_jobs.pages_to_cases(spark, sf0001))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_result_of_the_upsert_does_not_parse_pages_again(spark, sf0001, capsys):
    page_streams.case_pages_stream_upsert(spark, sf0001).explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan or "FileScan parquet" in plan
    assert "MapInArrow" not in plan


def test_registered_streams_resume_over_folder_tables(spark, sf0001, tmp_path):
    land, state = str(tmp_path / "land"), str(tmp_path / "state")
    names = ("docket_pages", "case_pages", "stored_cases")
    tables = {n: spark.read.parquet(f"{sf0001}/{n}.parquet") for n in names}
    for name, table in tables.items():
        first = table if name == "stored_cases" else table.where("page_id % 2 = 0")
        first.write.parquet(f"{land}/{name}.parquet")
    page_streams.docket_stream_rows(spark, land, f"{state}/dockets").count()
    page_streams.case_pages_stream_upsert(spark, land, f"{state}/cases").count()
    for name in names[:2]:
        tables[name].where("page_id % 2 = 1").write.mode("append").parquet(f"{land}/{name}.parquet")
    dockets = page_streams.docket_stream_rows(spark, land, f"{state}/dockets")
    assert sorted(map(tuple, dockets.collect())) == sorted(map(tuple, page_jobs.distinct_docket(spark, sf0001).collect()))
    got = page_streams.case_pages_stream_upsert(spark, land, f"{state}/cases")
    want = merge.merge_batch(store_jobs.case_table_scan(spark, sf0001), page_jobs.page_cases(spark, sf0001))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    log = spark.read.parquet(f"{state}/cases/fetches")
    assert log.where("_rec.type <> 'FED' and _rec.plaintiff is not null").count() == 0
    rejects = spark.read.parquet(f"{state}/cases/rejects")
    last = rejects.where(rejects.run == rejects.agg({"run": "max"}).first()[0])
    assert last.count() == page_jobs.case_rejects(spark, sf0001).count()


def test_alerts_are_given_once(spark, sf0001, tmp_path):
    land, state = str(tmp_path / "land"), str(tmp_path / "state")
    pages = spark.read.parquet(f"{sf0001}/case_pages.parquet")
    pages.where("page_id % 2 = 0").write.parquet(f"{land}/case_pages.parquet")
    first = {tuple(r) for r in page_streams.eviction_alerts_stream(spark, land, state).collect()}
    pages.write.mode("append").parquet(f"{land}/case_pages.parquet")  # the first half lands again
    found = [tuple(r) for r in page_streams.eviction_alerts_stream(spark, land, state).collect()]
    records = page_jobs.case_records_all(pages).where("reject_reason is null and type = 'FED'")
    standing = records.where(evicted_flag(parse_history(records.action_history))).select("case_number").distinct().collect()
    assert first < set(found) and len(found) == len(set(found))
    assert sorted(r[0] for r in found) == sorted(r.case_number for r in standing)


def test_rejects_of_the_upsert_read_no_party_data(spark, sf0001, tmp_path):
    state = str(tmp_path / "state")
    page_streams.case_pages_stream_upsert(spark, sf0001, state)
    rejects = page_streams.upserted_store(spark, sf0001, state)[1]
    leaves = rejects._jdf.queryExecution().optimizedPlan().collectLeaves()
    read = " ".join(leaves.apply(i).schema().catalogString() for i in range(leaves.size()))
    assert "reject_reason" in read and "plaintiff" not in read and "action_history" not in read
