"""Sequential replay equals merging the files one at a time with Spark."""

from pyspark.sql import functions as F

from courtrecs import schemas
from courtrecs.operators import merge
from courtrecs.plans import backup_jobs, store_jobs


def test_sequential_replay_matches_brute_force(spark, sf0001):
    batch = backup_jobs.replay_batch(spark, sf0001).cache()
    landed = backup_jobs.backup_records(spark, sf0001)
    files = sorted(r.file_name for r in landed.select("file_name").distinct().collect())
    state = store_jobs.case_table_scan(spark, sf0001)
    for name in files:
        state = merge.merge_batch(state, batch.where(F.col("file_name") == name), ["record_no"]).drop("file_name")
        state = spark.createDataFrame(state.collect(), state.schema)
    cols = schemas.CASE_COLUMNS + schemas.STORE_NOTES_COLUMNS
    want = sorted(map(tuple, state.select(cols).collect()), key=repr)
    got = sorted(map(tuple, backup_jobs.replay_backups_sequential(spark, sf0001).select(cols).collect()), key=repr)
    assert len(got) == len(want)
    assert got == want


def test_a_last_file_without_eviction_cases_recounts_hearings(spark, sf0001, tmp_path):
    folder = str(tmp_path)
    for name in ("backup_records", "stored_cases"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    records = spark.read.parquet(f"{sf0001}/backup_records.parquet")
    header = records.where("record_no = 0").limit(1).withColumn("file_name", F.lit("~last.csv"))
    header.select(records.columns).write.mode("append").parquet(f"{folder}/backup_records.parquet")
    got = backup_jobs.replay_backups_sequential(spark, folder)
    assert {r.num_hearings for r in got.select("num_hearings").distinct().collect()} == {1}
