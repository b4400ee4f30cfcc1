"""Page parsing and extraction on hand-written pages, plus a round trip."""

import datetime as dt
import tracemalloc

import pyarrow as pa
import pytest

from courtrecs.operators import extract
from courtrecs.plans import page_jobs
from courtrecs.sources.html import _Columns, parse_tables, parse_tables_text, table_batches

# Docket and case pages made up for the test.
DOCKET_PAGE = """<table>
<tr><th>Case</th><th>Party</th></tr>
<tr><td class="case_no">20C00001</td><td class="defendant">DOE, A</td></tr>
<tr><td class="case_no wide"><a>20C00001</a></td><td class="defendant">ROE, B</td></tr>
<tr><td class="center">vacated</td></tr>
</table>"""

CASE_PAGE = """<table class="status">
<tr><td><b>Case Title:</b></td><td>ACME &amp; CO v DOE</td><td>Type:</td><td>FED</td></tr></table>
<table class="party"><tr><th>Party Type</th><th>Name</th><th>Attorney Name</th></tr>
<tr><td>PLAINTIFF</td><td>ACME</td><td>LAW LLP</td></tr></table>
<table class="party"><tr><th>Party Type</th><th>Name</th><th>Attorney Name</th></tr>
<tr><td>DEFENDANT</td><td>DOE, A</td><td></td></tr>
<tr><td>DEFENDANT</td><td>ROE, B</td><td></td></tr></table>
<table class="actions"><tr><th>Act Date</th><th>Description</th><th>Status</th></tr>
<tr><td>09/10/2020</td><td>Writ of Restitution</td><td>Issued</td></tr>
<tr><td>09/02/2020</td><td>FED Hearing</td><td>Held</td></tr>
<tr><td colspan="3">skipped: wrong width</td></tr></table>"""

NO_STATUS = "<html><body><p>Session expired</p></body></html>"
TWO_TYPES = CASE_PAGE.replace("<td>Type:</td><td>FED</td>", "<td>Type:</td><td>FED</td><td>Type:</td><td>CV</td>")
NO_DEFENDANT = CASE_PAGE.replace("DEFENDANT", "OTHER PARTY")
NO_ACTIONS = CASE_PAGE.split('<table class="actions">')[0]

DAY = dt.date(2020, 9, 2)
TS = dt.datetime(2020, 9, 20, 10, 0)


def _dockets(spark):
    rows = [(1, DAY, "104", TS, DOCKET_PAGE), (1, DAY, "104", TS, DOCKET_PAGE)]
    return spark.createDataFrame(rows, "page_id long, date date, room string, fetched_at timestamp_ntz, html string")


def _cases(spark, pages):
    rows = [(i, num, DAY, "104", TS, html) for i, (num, html) in enumerate(pages)]
    return spark.createDataFrame(rows, "page_id long, case_number string, date date, room string, fetched_at timestamp_ntz, html string")


def test_docket_cleanup_and_distinct(spark):
    cleaned = page_jobs.docket_cleanup_of(_dockets(spark)).dropDuplicates(["page_id", "row_idx"])
    assert sorted(r.case_number for r in cleaned.collect()) == ["20C00001", "20C00001"]
    keys = page_jobs.distinct_docket_of(_dockets(spark)).collect()
    assert [(k.case_number, k.date, k.room) for k in keys] == [("20C00001", DAY, "104")]


def test_case_record_fields(spark):
    rec = page_jobs.case_records_all(_cases(spark, [("20C00001", CASE_PAGE)])).first()
    assert rec.reject_reason is None
    assert (rec.case_title, rec.type, rec.total_amount) == ("ACME & CO v DOE", "FED", "")
    assert (rec.plaintiff, rec.plaintiff_attorney) == ("ACME", "LAW LLP")
    assert (rec.defendant, rec.defendant_attorney) == ("DOE, A| ROE, B", ", ")
    assert rec.action_history == "09/02/2020|FED Hearing|Held, 09/10/2020|Writ of Restitution|Issued"


def test_reject_reasons(spark):
    pages = [("N1", NO_STATUS), ("N2", TWO_TYPES), ("N3", NO_DEFENDANT), ("N4", NO_ACTIONS)]
    got = {r.case_number: r.reject_reason for r in page_jobs.case_records_all(_cases(spark, pages)).collect()}
    assert got == {"N1": "no_status_table", "N2": "repeated_label", "N3": "no_defendant", "N4": "no_actions"}


def test_pages_to_cases_and_missing_page(spark, tmp_path):
    dockets = _dockets(spark)
    cases, rejects = page_jobs.save_cases(dockets, _cases(spark, [("OTHER", CASE_PAGE)]), str(tmp_path / "missing"))
    assert cases.count() == 0
    assert [(r.case_number, r.reason) for r in rejects.collect()] == [("20C00001", "no_page")]
    cases, rejects = page_jobs.save_cases(dockets, _cases(spark, [("20C00001", CASE_PAGE)]), str(tmp_path / "found"))
    row = cases.first()
    assert (row.writ_of_restitution, row.evicted_flag, row.num_hearings, row.scraped_on) == (True, True, 1, TS.date())
    assert rejects.count() == 0


def test_id_table_cleans_text(spark):
    html = ('<table class="nav"><tr><td>x</td></tr></table><table id="dockettable"><tr><th>Case #</th><th>Party Name</th></tr>'
            '<tr><td> C1 </td><td>DOE,<br>A  <b>B</b></td></tr></table>')
    df = spark.createDataFrame([(1, html)], "page_id long, html string")
    rows = extract.id_table_rows(parse_tables(df), ["page_id"], "dockettable").collect()
    assert [dict(r.cells) for r in rows] == [{"Case #": "C1", "Party Name": "DOE, A B"}]


def test_round_trip_of_real_records(spark, sf0001):
    """Records rendered back to pages extract to the same values."""
    recs = page_jobs.case_records(spark, sf0001).limit(50).collect()

    def render(r):
        parties = "".join(f"<tr><td>PLAINTIFF</td><td>{n}</td><td></td></tr>" for n in r.plaintiff.split(", "))
        parties += "".join(f"<tr><td>DEFENDANT</td><td>{n}</td><td></td></tr>" for n in r.defendant.split("| "))
        import html as h

        return (f'<table class="status"><tr><td>Case Title:</td><td>{h.escape(r.case_title)}</td><td>Type:</td><td>FED</td></tr></table>'
                f'<table class="party"><tr><th>Party Type</th><th>Name</th><th>Attorney Name</th></tr>{parties}</table>'
                '<table class="actions"><tr><th>Act Date</th><th>Description</th><th>Status</th></tr>'
                '<tr><td>01/01/2020</td><td>X</td><td></td></tr></table>')

    simple = [r for r in recs if "<" not in r.plaintiff + r.defendant + r.case_title and r.type == "FED"]
    pages = _cases(spark, [(r.case_number, render(r)) for r in simple])
    back = {r.page_id: r for r in page_jobs.case_records_all(pages).collect()}
    for i, r in enumerate(simple):
        assert back[i].case_title == r.case_title and back[i].defendant == r.defendant and back[i].plaintiff == r.plaintiff


@pytest.mark.parametrize(
    "page, tables, texts",
    [
        ("<!-- <table id='x'><tr><td>old</td></tr></table> --><table id='y'><tr><td>new</td></tr></table>", ["y"], ["new"]),
        ("<table id='a'><tr><td>1</td></tr></table><table id='b'><tr><td>2", ["a", "b"], ["1", "2"]),
        ("<p>İİİ</p><table id='a'><tr><td>1</td></tr></table>", ["a"], ["1"]),
        ("<tr><td>alone</td></tr><table id='a'><tr><td>1</td></tr></table>", ["a", None], ["1", "alone"]),
    ],
    ids=["commented out", "cut off", "letter that grows in lower case", "row outside a table"],
)
def test_whole_pages_are_parsed(page, tables, texts):
    """Pages made up for the test."""
    found = parse_tables_text(page)
    assert [t["id"] for t in found] == tables
    assert [c["text"] for t in found for r in t["rows"] for c in r["cells"]] == texts


def test_parsing_takes_no_more_memory_for_more_pages():
    html = [None, DOCKET_PAGE * 300, ""] + [DOCKET_PAGE * 20] * 1000
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(len(html))), "html": html})
    ids, rows = [], 0
    tracemalloc.start()
    for batch in table_batches("html", ["page_id"])(iter([pages])):
        ids += batch.column("page_id").to_pylist()
        rows += sum(len(t["rows"]) for tables in batch.column("tables").slice(0, 2).to_pylist() for t in tables or [])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ids == list(range(len(html))) and rows > 4 * 300
    assert peak < 60 << 20


def test_markup_that_pages_repeat_is_read_once():
    columns, read = _Columns(), []
    columns.markup._read = lambda *piece: read.append(piece) or type(columns.markup)._read(*piece)
    for _ in range(3):
        columns.add(DOCKET_PAGE * 2)
    assert read and len(read) == len(set(read))
    assert columns.pages == [0, len(columns.ids) // 3, len(columns.ids) // 3 * 2]


def _case_page(party: str, actions: str) -> str:
    status = "<table class='status'><tr><td>Type:</td><td>FED</td><td>Total:</td><td>$5</td></tr></table>"
    return f"{status}<table class='party'>{party}</table><table class='actions'>{actions}</table>"


def test_each_table_of_a_case_page_is_looked_up_once(spark, sf0001):
    records = page_jobs.case_records_all(page_jobs.case_pages(spark, sf0001))
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f".classes, {cls})") for cls in ("status", "party", "actions")] == [1, 1, 1]


def test_cells_are_read_by_the_first_header_of_their_name(spark):
    # Pages made up for this test.
    party = (
        "<tr><th>Name</th><th>Party Type</th><th>Name</th></tr><tr><td>A &amp; B</td><td>PLAINTIFF</td><td>other</td></tr>"
        "<tr><td>short</td><td>PLAINTIFF</td></tr><tr><td>C</td><td>DEFENDANT</td><td></td></tr>"
    )
    actions = "<tr><th>Description</th><th>Act Date</th></tr><tr><td>Writ</td><td>02/01/2020</td></tr><tr><td>Filed</td><td>01/01/2020</td></tr>"
    rows = [(1, _case_page(party, actions)), (2, _case_page(party, "")), (3, "no tables"), (4, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr(
        "page_id", "'19C1' as case_number", "date'2020-01-02' as date", "'104' as room", "timestamp_ntz'2020-01-03 00:00:00' as fetched_at", "html"
    )
    wanted = ["type", "case_title", "plaintiff", "defendant", "plaintiff_attorney", "action_history", "reject_reason"]
    found = {r.page_id: tuple(r[c] for c in wanted) for r in page_jobs.case_records_all(pages).collect()}
    assert found == {
        1: ("FED", "", "A & B", "C", "", "01/01/2020|Filed|, 02/01/2020|Writ|", None),
        2: ("FED", "", "A & B", "C", "", "", "no_actions"),
        3: (None, None, "", "", "", "", "no_status_table"),
        4: (None, None, None, None, None, "", "no_status_table"),
    }
