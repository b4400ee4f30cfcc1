"""Outcome flags and history parsing on hand-written histories."""

from pyspark.sql import functions as F

from courtrecs.functions import history

# writ ; evicted ; action_history -- histories made up for the test.
CASES = [
    (False, False, "09/02/2020|FED Hearing|Held"),
    (True, True, "09/02/2020|FED Hearing|Held, 09/10/2020|Writ of Restitution|Issued"),
    (True, False, "09/10/2020|Writ of Restitution|, 09/20/2020|Dismissed With Prejudice|"),
    (True, False, "09/10/2020|Writ of Restitution|, 09/10/2020|DISMISSED - without prejudice|"),
    (True, True, "09/01/2020|Writ of Restitution|, 09/05/2020|Dismissed With Prejudice|, 09/10/2020|Writ of Restitution|"),
    (True, False, "01/05/2021|Dismissed With Prejudice|, 12/20/2020|Writ of Restitution|"),
    (False, False, "09/10/2020|Writ of Restitution Returned|"),
    (True, True, "09/10/2020|writ-of-restitution|Vacated, 09/20/2020|Dismissed|"),
    (True, True, "|Writ of Restitution|, 09/20/2020|Dismissed With Prejudice|"),
    (True, False, "09/10/2020|Writ of Restitution|, 09/20/2020|Dismissed, With Prejudice|"),
    (True, True, "not an entry, 09/10/2020|Writ of Restitution|"),
    (False, False, ""),
]


def test_outcome_flags(spark):
    df = spark.createDataFrame([(h,) for _, _, h in CASES] + [(None,)], "h string")
    e = history.parse_history(F.col("h"))
    got = {r.h: (r.w, r.e) for r in df.select("h", history.writ_flag(e).alias("w"), history.evicted_flag(e).alias("e")).collect()}
    for writ, evicted, h in CASES:
        assert got[h] == (writ, evicted), h
    assert got[None] == (False, False)
    # Law: evicted implies writ.
    assert all(w or not ev for w, ev in got.values())


def test_parse_splits_only_before_dated_entries(spark):
    df = spark.createDataFrame([("09/10/2020|Dismissed, With Prejudice|x, 1/2/2021 9:05 AM|Writ of Restitution|, bad",)], "h string")
    rows = df.select(F.inline(history.parse_history(F.col("h")))).collect()
    assert [r.pos for r in rows] == [0, 1]
    assert rows[0].description == "Dismissed, With Prejudice"
    assert rows[0].action == "DISMISSEDWITHPREJUDICE"
    assert str(rows[1].ts) == "2021-01-02 09:05:00"
    assert rows[1].act_date_text == "1/2/2021 9:05 AM"


def test_normalize_action(spark):
    df = spark.createDataFrame([("Writ of Restitution",), ("WRIT OF RESTITUTION",), ("writ-of-restitution",), ("Ève 2 – ok",)], "d string")
    got = [r.a for r in df.select(history.normalize_action(F.col("d")).alias("a")).collect()]
    assert got[:3] == ["WRITOFRESTITUTION"] * 3
    assert got[3] == "ÈVE2OK"


def test_actions_by_time_puts_undated_last(spark):
    df = spark.createDataFrame([("|B|, 09/10/2020|A|, 09/01/2020|C|",)], "h string")
    acts = df.select(history.actions_by_time(history.parse_history(F.col("h"))).alias("a")).first().a
    assert [a.action for a in acts] == ["C", "A", "B"]


def test_outcome_entries_give_the_same_flags(spark):
    df = spark.createDataFrame([(h,) for _, _, h in CASES] + [(None,)], "h string")
    e = history.outcome_entries(F.col("h"))
    got = {r.h: (r.w, r.e) for r in df.select("h", history.writ_flag(e).alias("w"), history.evicted_flag(e).alias("e")).collect()}
    assert got == {None: (False, False)} | {h: (writ, evicted) for writ, evicted, h in CASES}
