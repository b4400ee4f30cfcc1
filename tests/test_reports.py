"""Reports over small stores written for these tests; names and histories are made up."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from courtrecs import schemas
from courtrecs.plans import page_jobs, publish_jobs, report_jobs, store_jobs

WRIT = "{}|Writ of Restitution|"
COLUMNS = schemas.CASE_COLUMNS + schemas.STORE_NOTES_COLUMNS


def _case(number, day, **values):
    return {c: "" for c in COLUMNS} | {"case_number": number, "date": day, "type": "FED"} | values


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rows = [
        _case("A1", "2020-01-06", plaintiff="Oak Homes, LLC", defendant="Ann Lee|ALL OTHER OCCUPANTS", evicted_flag="True",
              writ_of_restitution="True", plaintiff_attorney="Roe, Poe, Roe",
              action_history="01/02/2020|Complaint|, 01/06/2020 9:00 AM|FED Hearing|, " + WRIT.format("01/12/2020")),
        _case("A2", "2020-02-03", plaintiff="OAK HOMES LLC", defendant=" ANN LEE |Ann Lee|All Other Occupants",
              plaintiff_attorney="Poe",
              action_history="01/20/2020|FED Hearing|, 02/03/2020|FED-hearing|, 01/20/2020|fed hearing|x, 02/10/2020|FED Hearing|"),
        _case("A3", "2020-02-04", plaintiff="", defendant="Ann Lee", action_history="soon|" + WRIT.format("").lstrip("|")),
        _case("C1", "2020-02-04", type="CIVIL", plaintiff="Oak Homes LLC", defendant="Ann Lee", plaintiff_attorney="Poe"),
    ]
    folder = str(tmp_path_factory.mktemp("store"))
    schema = ", ".join(f"{c} string" for c in COLUMNS)
    spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in rows], schema).write.parquet(f"{folder}/stored_cases.parquet")
    return folder


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_attorney_outcomes(spark, tables):
    assert _rows(report_jobs.plaintiff_attorney_outcomes(spark, tables)) == [
        ("", 1, 0, 0, 0.0, 0.0), ("Poe", 2, 1, 1, 0.5, 0.5), ("Roe", 1, 1, 1, 1.0, 1.0)]


def test_hearing_gaps(spark, tables):
    assert _rows(report_jobs.hearing_gaps(spark, tables)) == [
        ("A2", date(2020, 2, 3), date(2020, 1, 20), 14), ("A2", date(2020, 2, 10), date(2020, 2, 3), 7)]


def test_repeat_filings(spark, tables):
    assert _rows(report_jobs.repeat_filings(spark, tables)) == [
        ("OAK HOMES LLC", "ANN LEE", 2, date(2020, 1, 6), date(2020, 2, 3), 1)]


def test_days_to_eviction(spark, tables):
    assert _rows(report_jobs.days_to_eviction(spark, tables)) == [(date(2020, 1, 1), 2, 1, 10.0)]


def test_regional_weeks_count_each_case_once(spark, sf0001):
    got = report_jobs.regional_weekly_cases(spark, sf0001)
    city = got.where("court_location = 'City Court'").agg(F.sum("cases")).first()[0]
    assert city == store_jobs.current_fed_cases(spark, sf0001).where("date is not null").count()
    assert got.where("court_location <> 'City Court'").count() > 0
    assert got.where("weekday(week_start) <> 0").count() == 0


def test_rejects_by_reason_sum_to_all_rejects(spark, sf0001):
    got = report_jobs.docket_rejects_by_reason(spark, sf0001).collect()
    assert sum(r.rejects for r in got) == page_jobs.case_rejects(spark, sf0001).count() > 0
    keys = [r.date for r in page_jobs.distinct_docket(spark, sf0001).collect()]
    for r in got:
        assert r.docket_keys == sum(0 <= (d - r.week_start).days < 7 for d in keys)


def test_batch_changes_match_a_comparison_of_both_tables(spark, sf0001):
    def watched(df):
        return {r.case_number: (r.date, r.writ_of_restitution, r.evicted_flag) for r in df.collect()}

    before, after = watched(store_jobs.latest_per_case(spark, sf0001)), watched(publish_jobs.merge_batch(spark, sf0001))
    got = {r.case_number: r for r in report_jobs.batch_changes(spark, sf0001).collect()}
    assert set(got) == {k for k, v in after.items() if before.get(k) != v} != set()
    assert {k for k, r in got.items() if r.change == "new"} == set(after) - set(before)


def test_outreach_leaves_out_cases_with_any_note(spark, sf0001):
    found = report_jobs.outreach_list(spark, sf0001, "2020-01-01", "2020-12-31").collect()
    cases = {}
    for r in page_jobs.page_cases(spark, sf0001).where("year(date) = 2020").collect():
        cases.setdefault(r.case_number, []).append((r.date, r.room, r.plaintiff, r.defendant))
    noted = {r.case_number for r in store_jobs.stored_raw(spark, sf0001).collect() if (r.notes + r.outreach_status + r.volunteer).strip()}
    assert cases.keys() & noted
    assert sorted(tuple(r) for r in found) == sorted((n, *min(rows), len(rows)) for n, rows in cases.items() if n not in noted)
