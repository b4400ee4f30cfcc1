"""Calendar parts, week starts and free-form dates."""

import datetime as dt

from pyspark.sql import functions as F

from courtrecs.functions import dates


def test_calendar_parts_and_monday(spark):
    rows = [("2020-09-06", 2020, 36, "2020-08-31"), ("2020-12-31", 2020, 53, "2020-12-28"),
            ("2021-01-01", 2021, 53, "2020-12-28"), ("2019-01-02", 2019, 1, "2018-12-31"),
            ("2019-12-30", 2019, 1, "2019-12-30")]
    df = spark.createDataFrame([(dt.date.fromisoformat(r[0]),) for r in rows], "d date")
    y, _, w = dates.calendar_parts(F.col("d"))
    got = df.select("d", y.alias("y"), w.alias("w"), dates.week_start(F.col("d")).alias("m")).collect()
    by_date = {r.d.isoformat(): (r.y, r.w, r.m.isoformat()) for r in got}
    for d, y_, w_, m in rows:
        assert by_date[d] == (y_, w_, m)


def test_canonical_date_formats(spark):
    cases = {
        "2020-09-01": "2020-09-01", " 9/1/2020 ": "2020-09-01", "09/01/2020 8:30 AM": "2020-09-01",
        "2020-09-01 10:00:00": "2020-09-01", "1/5/21": "2021-01-05", "1/5/2021 13:05": "2021-01-05",
        "########": None, "": None, "junk": None, "2020-9-1": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.d for r in df.select("t", dates.canonical_date(F.col("t")).alias("d")).collect()}
    for text, want in cases.items():
        assert (got[text].isoformat() if got[text] else None) == want, text


def test_parse_flag_and_int_text(spark):
    df = spark.createDataFrame([("True", "2020.0"), (" false ", "7"), ("TRUE", "x"), ("", "1.5"), ("1", "")], "f string, n string")
    got = df.select(dates.parse_flag(F.col("f")).alias("f"), dates.parse_int_text(F.col("n")).alias("n")).collect()
    assert [r.f for r in got] == [True, False, True, None, None]
    assert [r.n for r in got] == [2020, 7, None, None, None]
