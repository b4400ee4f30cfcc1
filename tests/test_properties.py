"""Laws that hold whatever the data."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtrecs.functions import history
from courtrecs.operators import cleaning, rollups
from courtrecs.plans import store_jobs

DESCRIPTIONS = ["Writ of Restitution", "WRIT OF RESTITUTION", "Dismissed With Prejudice", "Dismissed, With Prejudice",
                "DISMISSED - without prejudice", "FED Hearing", "Writ of Restitution Returned", "Summons Issued"]
DATES = ["", "09/01/2020", "09/10/2020", "9/10/2020 1:15 PM", "12/31/2020", "01/02/2021"]

entry = st.tuples(st.sampled_from(DATES), st.sampled_from(DESCRIPTIONS), st.sampled_from(["", "Held", "Issued"]))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(entry, min_size=0, max_size=6), min_size=1, max_size=40), st.randoms())
def test_flags_are_order_free_and_eviction_needs_a_writ(spark, histories, rnd):
    rows = []
    for i, entries in enumerate(histories):
        text = ", ".join("|".join(e) for e in entries)
        shuffled = list(entries)
        rnd.shuffle(shuffled)
        rows += [(i, 0, text), (i, 1, ", ".join("|".join(e) for e in shuffled))]
    df = spark.createDataFrame(rows, "i int, v int, h string").withColumn("_e", history.parse_history(F.col("h")))
    got = df.select("i", "v", history.writ_flag(F.col("_e")).alias("w"), history.evicted_flag(F.col("_e")).alias("e")).collect()
    by = {}
    for r in got:
        assert r.w or not r.e
        by.setdefault(r.i, set()).add((r.w, r.e))
    assert all(len(v) == 1 for v in by.values())


def test_rollups_sum_to_the_case_count(spark, sf001):
    cases = cleaning.fed_cases(store_jobs.latest_per_case(spark, sf001)).cache()
    n = cases.count()
    assert rollups.weekly_totals(cases).agg(F.sum("num_fed_hearings")).first()[0] == n
    assert rollups.monthly_totals(cases).agg(F.sum("num_fed_hearings")).first()[0] == n
    assert rollups.weekly_totals_iso(cases).agg(F.sum("num_fed_hearings")).first()[0] == cases.where(F.col("date").isNotNull()).count()


def test_merge_ignores_input_partitioning(spark, sf0001):
    from courtrecs.operators import merge

    stored = store_jobs.case_table_scan(spark, sf0001)
    a = sorted(map(tuple, merge.merge_batch(stored, None).collect()), key=repr)
    b = sorted(map(tuple, merge.merge_batch(stored.repartition(7, F.rand(random.randint(0, 99))), None).collect()), key=repr)
    assert a == b
