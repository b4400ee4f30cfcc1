"""Patterns over small stores against direct calculations; names and histories are made up for the tests."""

import math
import random
from datetime import date, timedelta
from pathlib import Path

from courtrecs import schemas
from courtrecs.plans import pattern_jobs

COLUMNS = schemas.CASE_COLUMNS + schemas.STORE_NOTES_COLUMNS


def _store(spark, folder, rows):
    full = [{c: "" for c in COLUMNS} | {"case_number": f"C{i}", "date": "2020-05-01", "type": "FED"} | r for i, r in enumerate(rows)]
    schema = ", ".join(f"{c} string" for c in COLUMNS)
    spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in full], schema).write.parquet(f"{folder}/stored_cases.parquet")
    return str(folder)


def _history(*entries):
    return ", ".join(f"{d:%m/%d/%Y}|{action}|" for d, action in entries)


def test_survival_counts_open_cases(spark, tmp_path):
    day = date(2020, 1, 6)
    filed = lambda end, *more: {"action_history": _history((day, "Complaint"), *more), "scraped_on": str(day + timedelta(end))}
    writ = lambda n: (day + timedelta(n), "Writ of Restitution")
    rows = [filed(90, writ(10)), filed(90, writ(10)), filed(5), filed(20), filed(90, writ(30)), filed(-1), {"action_history": "", "scraped_on": "2020-02-02"}]
    found = sorted(tuple(r) for r in pattern_jobs.eviction_survival(spark, _store(spark, tmp_path, rows)).collect())
    assert found == [(2020, 10, 4, 2, 0.5), (2020, 30, 1, 1, 0.0)]


def test_surges_equal_a_scan_of_all_periods(spark, tmp_path):
    pick, start = random.Random(6), date(2020, 1, 6)
    filings = [(pick.choice(["Oak LLC", "Elm Co", "Ash Inc", "OAK, L.L.C."]), pick.randrange(12)) for _ in range(120)] + [("Elm Co", 7)] * 9 + [("Few", 3)] * 2
    rows = [{"plaintiff": who, "action_history": _history((start + timedelta(7 * week + pick.randrange(7)), "Complaint"))} for who, week in filings]
    found = {r.landlord: r for r in pattern_jobs.filing_surges(spark, _store(spark, tmp_path, rows)).collect()}
    groups = {"OAK, L.L.C.": {"Oak LLC", "OAK, L.L.C."}, "Elm Co": {"Elm Co"}, "Ash Inc": {"Ash Inc"}}
    assert set(found) == set(groups)
    for name, spellings in groups.items():
        weeks = [w for who, w in filings if who in spellings]
        periods = []
        for a in range(12):
            for b in range(a, 12):
                c, e = sum(a <= w <= b for w in weeks), len(weeks) * sum(a <= w <= b for _, w in filings) / len(filings)
                if c > e:
                    rest = (len(weeks) - c) * math.log((len(weeks) - c) / (len(weeks) - e)) if c < len(weeks) else 0
                    periods.append((round(c * math.log(c / e) + rest, 9), a - b, -a, c))
        gain, length, first, c = max(periods)
        row = found[name]
        assert (row.first_week, row.last_week) == (start + timedelta(-7 * first), start + timedelta(7 * (-first - length)))
        assert (row.total_cases, row.cases, round(row.gain, 9)) == (len(weeks), c, gain)


def test_courses_equal_a_search_of_all_cases(spark, tmp_path):
    pick, start = random.Random(9), date(2020, 1, 6)
    actions = ["COMPLAINT", "HEARING", "WRITOFRESTITUTION"]
    cases = [[(start + timedelta(pick.randrange(8)), pick.choice(actions)) for _ in range(pick.randrange(10))] for _ in range(40)]
    store = _store(spark, tmp_path, [{"action_history": _history(*c)} for c in cases])
    found = {tuple(r.course): (r.cases, r.evictions) for r in pattern_jobs.case_courses(spark, store, 0.1).collect()}

    def follows(case, course):
        day = date.min
        for action in course:
            later = [d for d, a in case if a == action and d > day]
            if not later:
                return False
            day = min(later)
        return True

    want, level = {}, [()]
    while level:
        level = [(*c, a) for c in level for a in actions]
        counts = {c: [x for x in cases if follows(x, c)] for c in level}
        level = [c for c in level if len(counts[c]) / len(cases) >= 0.1]
        want |= {c: (len(counts[c]), sum(any(a == actions[2] for _, a in x) for x in counts[c])) for c in level}
    assert found == want and max(map(len, want)) > 2


def test_courses_of_more_cases_alike_store_no_more(spark, tmp_path):
    kept = Path(spark.conf.get("spark.checkpoint.dir"))
    written = lambda: sum(f.stat().st_size for f in kept.rglob("part-*"))
    sizes = []
    for n in (20, 800):
        before = written()
        histories = [_history(*((date(2020, 1, 1) + timedelta(i % 50 + 3 * k), f"Step {k}") for k in range(5))) for i in range(n)]
        store = _store(spark, tmp_path / str(n), [{"action_history": h} for h in histories])
        found = pattern_jobs.case_courses(spark, store).collect()
        assert len(found) == 31 and {r.cases for r in found} == {n}
        sizes.append(written() - before)
    assert 0 < sizes[1] < 3 * sizes[0]


def test_names_within_two_edits(spark):
    pick = random.Random(2)
    names = {"".join(pick.choices("ABÉ", k=pick.randrange(1, 8))) for _ in range(120)} | {"LONGNAMELLC", "LONGNAMLLC", "LNGNAMELC", "OTHERLLC"}

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    df = spark.createDataFrame([(n,) for n in names], "name string")
    found = {(r.a, r.b): r.edits for r in pattern_jobs.within_edits(df, 2).collect()}
    assert found == {(a, b): edits(a, b) for a in names for b in names if a < b and edits(a, b) <= 2}
