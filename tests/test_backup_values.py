"""Values of backup and case page jobs on one small set of made-up files and pages."""

from datetime import date, datetime

from courtrecs import schemas
from courtrecs.plans import backup_jobs, page_jobs

COLUMNS = schemas.CASE_COLUMNS + schemas.STORE_NOTES_COLUMNS


def test_a_column_that_a_file_lacks_blanks_nothing(spark, tmp_path):
    stored = dict.fromkeys(COLUMNS, "") | {"case_number": "A", "date": "2020-03-01", "type": "FED", "notes": "call back", "outreach_status": "open"}
    spark.createDataFrame([tuple(stored.values())], ", ".join(f"{c} string" for c in stored)).write.parquet(f"{tmp_path}/stored_cases.parquet")
    records = [("a.csv", 0, "Case_Number,date,type,room,outreach_status"), ("a.csv", 1, "A,2020-03-02,FED,170"), ("a.csv", 1, "A,2020-03-02,FED,170")]
    spark.createDataFrame(records, "file_name string, record_no int, record string").write.parquet(f"{tmp_path}/backup_records.parquet")
    row = backup_jobs.replay_rederive(spark, str(tmp_path), str(tmp_path / "out")).first()
    assert (row.date, row.room, row.notes, row.outreach_status, row.num_hearings) == (date(2020, 3, 2), "170", "call back", "", 1)
    assert backup_jobs.lowercase_headers(spark, str(tmp_path)).first().columns[0] == "case_number"


PAGE = """<table class="status"><tr><td><b>Case Title:</b></td><td>OAK v LEE</td></tr><tr><td>Type:</td><td>FED</td><td>Type:</td><td>CV</td></tr></table>
<table class="party"><tr><th>Party Type</th><th>Name</th><th>Attorney Name</th></tr><tr><td>PLAINTIFF</td><td>OAK</td><td>ROE</td></tr></table>
<table class="party"><tr><th>Party Type</th><th>Name</th><th>Attorney Name</th></tr><tr><td>OTHER PARTY</td><td>POE</td><td></td></tr>
<tr><td>short row</td></tr><tr><td>DEFENDANT</td><td>LEE</td><td></td></tr></table>"""


def test_values_of_one_page(spark, tmp_path):
    row = (1, "A", date(2020, 3, 2), "104", datetime(2020, 3, 9), PAGE)
    schema = "page_id long, case_number string, date date, room string, fetched_at timestamp, html string"
    spark.createDataFrame([row, row], schema).write.parquet(f"{tmp_path}/case_pages.parquet")
    labels = {(r.label, r.hits, r.value) for r in page_jobs.labelled_values(spark, str(tmp_path)).collect()}
    assert labels == {("Case Title:", 1, "OAK v LEE"), ("Type:", 2, None), ("Total:", 0, "")}
    roles = sorted(tuple(r) for r in page_jobs.party_roles(spark, str(tmp_path)).collect())
    assert roles == [(1, 0, 1, "PLAINTIFF", "OAK", "ROE"), (1, 1, 3, "DEFENDANT", "LEE", "")]
    rows = page_jobs.class_table_rows(spark, str(tmp_path)).collect()
    assert sorted((r.table_class, r.table_idx, r.row_idx, r.cells["Name"]) for r in rows) == [("party", 0, 1, "OAK"), ("party", 1, 1, "POE"), ("party", 1, 3, "LEE")]
