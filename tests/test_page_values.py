"""Values of jobs over landed pages, on small tables whose pages, names and dates are made up for the tests."""

from datetime import date, datetime
from html.parser import HTMLParser

import pytest
from hypothesis import given
from hypothesis import strategies as st

from courtrecs.plans import page_jobs, report_jobs
from courtrecs.sources.html import VOID_TAGS, parse_tables_text

CASE_SCHEMA = "page_id long, case_number string, date date, room string, fetched_at timestamp, html string"
DOCKET_SCHEMA = "page_id long, date date, room string, fetched_at timestamp, html string"
DAY, LATER = date(2020, 9, 2), date(2020, 9, 3)


def _at(hour):
    return datetime(2020, 9, 20, hour)


def _table(mark, *rows):
    cells = lambda row: "".join(f"<td>{c}</td>" for c in row)
    return f"<table {mark}>" + "".join(f"<tr>{cells(r)}</tr>" for r in rows) + "</table>"


def _case_page(plaintiffs, actions=("09/01/2020|FED Hearing",), kind="FED"):
    parties = [("PLAINTIFF", p, "") for p in plaintiffs] + [("DEFENDANT", "Doe", "")]
    return (
        _table('class="status"', ("Case Title:", "A v B", "Type:", kind))
        + _table('class="party"', ("Party Type", "Name", "Attorney Name"), *parties)
        + _table('class="actions"', ("Act Date", "Description", "Status"), *[(*a.split("|"), "") for a in actions])
    )


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def save(spark, tmp_path):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_landlords_are_grouped_through_shared_cases(spark, save):
    pages = [("C1", ["Oak, LLC", "Elm Inc"]), ("C2", [" OAK LLC "]), ("C3", ["ELM INC.", "Ash"]), ("C4", ["Fir", "--"])]
    rows = [(i, c, DAY, "104", _at(1), _case_page(names)) for i, (c, names) in enumerate(pages)]
    rows += [rows[0], (9, "C1", DAY, "104", _at(2), _case_page(["Fir"], kind="CV"))]
    tables = save("case_pages", rows, CASE_SCHEMA)
    group = {(name, "Ash", 3, 3) for name in ("Ash", "ELM INC.", "OAK LLC")}
    assert set(_rows(report_jobs.landlord_groups(spark, tables))) == group | {("Fir", "Fir", 1, 1)}


def test_outcome_versions_join_equal_neighbours(spark, save):
    writ, dismissed = "09/05/2020|Writ of Restitution", "09/06/2020|Dismissed With Prejudice"
    histories = [["09/01/2020|FED Hearing"], ["09/01/2020|FED Hearing"], [writ], [writ, dismissed], [writ]]
    rows = [(i, "C1", DAY, "104", _at(i), _case_page(["Oak"], h)) for i, h in enumerate(histories)]
    tables = save("case_pages", [*rows[::-1], rows[1]], CASE_SCHEMA)
    assert _rows(report_jobs.outcome_versions(spark, tables)) == [
        ("C1", 1, _at(0), _at(2), False, False, 2),
        ("C1", 2, _at(2), _at(3), True, True, 1),
        ("C1", 3, _at(3), _at(4), True, False, 1),
        ("C1", 4, _at(4), None, True, True, 1),
    ]


def test_docket_entries_find_their_latest_page(spark, save):
    listed = "<table><tr><th>Case</th></tr>" + "".join(f'<tr><td class="case_no">C{i}</td></tr>' for i in (1, 2, 2)) + "</table>"
    save("docket_pages", [(1, DAY, "104", _at(1), listed)], DOCKET_SCHEMA)
    fetches = [(5, _at(2), DAY), (7, _at(3), DAY), (6, _at(3), DAY), (7, _at(3), DAY), (8, _at(9), LATER)]
    tables = save("case_pages", [(i, "C1", day, "104", at, "") for i, at, day in fetches], CASE_SCHEMA)
    assert _rows(page_jobs.docket_case_lookup(spark, tables)) == [("C1", DAY, "104", 7, 3), ("C2", DAY, "104", None, 0)]
    pending = _rows(page_jobs.pending_fetch_list(spark, tables, "2020-09-02", "2020-09-02"))
    assert pending == [("case", "C2", DAY, "104")] + [("docket", "", DAY, room) for room in ("170", "175", "186")]
    assert _rows(page_jobs.pending_fetch_list(spark, tables, "2020-09-03", "2020-09-02")) == []


class _Reference(HTMLParser):
    """Rows of a page by the standard library's parser: classes and text of each element in them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open, self.rows = [], []

    def handle_starttag(self, tag, attrs):
        cell = [tag, (dict(attrs).get("class") or "").split(), ""]
        for _, _, row in self.open:
            if row is not None:
                row.append(cell)
        if tag not in VOID_TAGS:
            self.open.append((tag, cell, [] if tag == "tr" else None))
            if tag == "tr":
                self.rows.append(self.open[-1][2])

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.open.pop()

    def handle_endtag(self, tag):
        if tag in [t for t, _, _ in self.open]:
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data):
        for _, cell, _ in self.open:
            cell[2] += data


MARKUP = [
    "<table id=x class='a b'>", "</table>", "<tr>", "</tr>", "<TD Class=c>", "</td>", "<br>", "<br/>", "<b>", "</b>", "<!-- <td> -->", "<!DOCTYPE html>",
    "a < b", "x &amp; y", "&lt;i&gt;", '<a href="x>y" class="k  l">', "</a>", "<script>if (a<b) '<td>'</script>", "<p/>", "é &nbsp;", '<th\n class="q">',
]


@given(st.lists(st.sampled_from(MARKUP), max_size=30))
def test_rows_equal_the_standard_parser(parts):
    page = "".join(parts)
    reference = _Reference()
    reference.feed(page)
    reference.close()
    rows = {r["page_row_idx"]: r["cells"] for t in parse_tables_text(page) if t["outer"] for r in t["rows"]}
    assert [[[c["tag"], c["classes"], c["text"]] for c in rows[i]] for i in sorted(rows)] == reference.rows
