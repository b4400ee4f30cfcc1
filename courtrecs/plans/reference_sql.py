"""Reference SQL (DuckDB dialect) stating what the store, tab and terminal jobs return.

Each constant runs over the landed tables registered as views under their
table names, and is written independently of the Spark code path (windows
instead of two-level aggregation, string functions instead of Spark
higher-order functions), so agreement between the two is a real check.
"""

from __future__ import annotations

_CORE_TEXT = [
    "case_number",
    "room",
    "case_title",
    "type",
    "total_amount",
    "plaintiff",
    "defendant",
    "plaintiff_attorney",
    "defendant_attorney",
    "action_history",
]
_NOTES = ["notes", "outreach_status", "volunteer"]


def _date(c: str) -> str:
    t = f"trim({c})"
    return (
        f"CASE WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_strptime({t}, '%Y-%m-%d')::DATE "
        f"WHEN regexp_matches({t}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$') THEN try_strptime({t}, '%m/%d/%Y')::DATE END"
    )


def _int(c: str, point_zero: bool, typ: str) -> str:
    t = f"trim({c})"
    pat = "^[+-]?\\d+(\\.0)?$" if point_zero else "^[+-]?\\d+$"
    return f"CASE WHEN regexp_matches({t}, '{pat}') THEN TRY_CAST(regexp_extract({t}, '^([+-]?\\d+)', 1) AS {typ}) END"


def _flag(c: str) -> str:
    return f"CASE lower(trim({c})) WHEN 'true' THEN true WHEN 'false' THEN false END"


_SCAN_SELECT = ",\n  ".join(
    ["case_number", f"{_date('date')} AS date"]
    + [c for c in _CORE_TEXT[1:]]
    + [
        f"{_date('scraped_on')} AS scraped_on",
        f"{_int('year', True, 'INTEGER')} AS year",
        f"{_int('month', True, 'INTEGER')} AS month",
        f"{_int('week', True, 'INTEGER')} AS week",
        f"{_flag('writ_of_restitution')} AS writ_of_restitution",
        f"{_flag('evicted_flag')} AS evicted_flag",
        f"{_int('num_hearings', False, 'BIGINT')} AS num_hearings",
    ]
    + _NOTES
)

_ORDERED = [
    "case_number", "date", "room", "case_title", "type", "total_amount", "plaintiff", "defendant",
    "plaintiff_attorney", "defendant_attorney", "action_history", "scraped_on", "year", "month", "week",
    "writ_of_restitution", "evicted_flag", "num_hearings",
] + _NOTES

# The stored table with types restored.
CASE_TABLE_SCAN_SQL = f"SELECT\n  {_SCAN_SELECT}\nFROM stored_cases"

_VALID = f"SELECT * FROM ({CASE_TABLE_SCAN_SQL}) s WHERE case_number IS NOT NULL AND case_number NOT IN ('', 'nan') AND date IS NOT NULL"

# Rows with a usable key and date.
VALID_CASE_KEYS_SQL = _VALID

# Eviction cases only.
FED_CASES_SQL = f"SELECT * FROM ({CASE_TABLE_SCAN_SQL}) s WHERE type = 'FED'"

# Rows per (case_number, date).
HEARINGS_PER_CASE_DATE_SQL = f"SELECT case_number, date, count(*) AS num_hearings FROM ({_VALID}) v GROUP BY 1, 2"

# Every valid row with its (case_number, date) row count.
ATTACH_NUM_HEARINGS_SQL = (
    f"SELECT case_number, date, room, count(*) OVER (PARTITION BY case_number, date) AS num_hearings FROM ({_VALID}) v"
)

# Notes columns of valid rows.
SPLIT_NOTES_SQL = f"SELECT case_number, notes, outreach_status, volunteer FROM ({_VALID}) v"

# Calendar parts of each distinct stored date.
CALENDAR_PARTS_SQL = (
    f"SELECT DISTINCT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, "
    f"CAST(weekofyear(date) AS INTEGER) AS week FROM ({CASE_TABLE_SCAN_SQL}) s WHERE date IS NOT NULL"
)

# Monday of each distinct stored date.
WEEK_START_SQL = (
    f"SELECT DISTINCT date, CAST(date_trunc('week', date) AS DATE) AS week_start "
    f"FROM ({CASE_TABLE_SCAN_SQL}) s WHERE date IS NOT NULL"
)

# Each distinct flag text read as a boolean.
PARSE_FLAG_SQL = (
    "SELECT text, " + _flag("text") + " AS flag FROM ("
    "SELECT writ_of_restitution AS text FROM stored_cases UNION SELECT evicted_flag FROM stored_cases) t "
    "WHERE text IS NOT NULL"
)

# Blank, 'nan' and repeated case keys.
STORE_KEY_AUDIT_SQL = (
    "SELECT case_number, rows, distinct_rows, CASE WHEN case_number = '' THEN 'blank' WHEN case_number = 'nan' "
    "THEN 'nan' ELSE 'repeated' END AS problem FROM ("
    "SELECT case_number, count(*) AS rows, count(DISTINCT s) AS distinct_rows FROM "
    "(SELECT case_number, stored_cases AS s FROM stored_cases) x WHERE case_number IS NOT NULL GROUP BY 1) a "
    "WHERE case_number IN ('', 'nan') OR rows > 1"
)


def _latest_sql() -> str:
    value_cols = [c for c in _ORDERED if c not in ("case_number", "num_hearings")]
    picks = ",\n  ".join(
        f"last_value({c} IGNORE NULLS) OVER (PARTITION BY case_number ORDER BY date, scraped_on NULLS FIRST, "
        f"{c} NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS {c}"
        for c in value_cols
    )
    picked = f"SELECT DISTINCT case_number,\n  {picks}\nFROM ({_VALID}) v"
    counts = f"SELECT case_number, date, count(*) AS num_hearings FROM ({_VALID}) v GROUP BY 1, 2"
    cols = ", ".join(f"p.{c}" if c != "num_hearings" else "c.num_hearings" for c in _ORDERED)
    return f"SELECT {cols} FROM ({picked}) p JOIN ({counts}) c ON p.case_number = c.case_number AND p.date = c.date"


# The store reduced to one row per case: each column's last non-null value.
LATEST_PER_CASE_SQL = _latest_sql()

_CURRENT_FED = f"SELECT * FROM ({LATEST_PER_CASE_SQL}) l WHERE type = 'FED'"

_MEASURES = (
    "count(*) AS num_fed_hearings, "
    "CAST(count_if(coalesce(writ_of_restitution, false)) AS BIGINT) AS num_writ_restitution, "
    "CAST(count_if(coalesce(evicted_flag, false)) AS BIGINT) AS num_evictions"
)
_RATES = (
    "CASE WHEN num_fed_hearings > 0 THEN num_evictions::DOUBLE / num_fed_hearings END AS eviction_rate, "
    "CASE WHEN num_fed_hearings > 0 THEN num_writ_restitution::DOUBLE / num_fed_hearings END AS judgement_rate, "
    "CASE WHEN num_fed_hearings > 0 THEN (num_writ_restitution - num_evictions)::DOUBLE / num_fed_hearings END "
    "AS mediation_rate"
)

# Monthly counts and rates of current FED cases.
MONTHLY_TOTALS_SQL = (
    f"SELECT year, month, num_fed_hearings, num_writ_restitution, num_evictions, {_RATES} FROM ("
    f"SELECT year, month, {_MEASURES} FROM ({_CURRENT_FED}) f GROUP BY 1, 2) a"
)

# Weekly counts by (calendar year, ISO week), labelled by the Monday of the earliest date.
WEEKLY_TOTALS_SQL = (
    f"SELECT CAST(date_trunc('week', first_date) AS DATE) AS week_start, num_fed_hearings, num_writ_restitution, "
    f"num_evictions, {_RATES} FROM (SELECT year, week, min(date) AS first_date, {_MEASURES} "
    f"FROM ({_CURRENT_FED}) f GROUP BY 1, 2) a"
)

# Weekly counts by Monday-start week.
WEEKLY_TOTALS_ISO_SQL = (
    f"SELECT week_start, num_fed_hearings, num_writ_restitution, num_evictions, {_RATES} FROM ("
    f"SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, {_MEASURES} FROM ({_CURRENT_FED}) f "
    f"WHERE date IS NOT NULL GROUP BY 1) a"
)

# Overall counts and rates.
OUTCOME_RATES_SQL = (
    f"SELECT num_fed_hearings, num_writ_restitution, num_evictions, {_RATES} FROM ("
    f"SELECT {_MEASURES} FROM ({_CURRENT_FED}) f) a"
)

# Top 20 plaintiffs by current FED cases.
MAIN_EVICTORS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY cases DESC, plaintiff) AS INTEGER) AS rank, plaintiff, cases, writs, "
    "evictions, evictions::DOUBLE / cases AS eviction_rate FROM ("
    "SELECT plaintiff, count(*) AS cases, CAST(count_if(coalesce(writ_of_restitution, false)) AS BIGINT) AS writs, "
    f"CAST(count_if(coalesce(evicted_flag, false)) AS BIGINT) AS evictions FROM ({_CURRENT_FED}) f GROUP BY 1) a "
    "ORDER BY cases DESC, plaintiff LIMIT 20"
)

# The one-row-per-case table numbered by (date, case_number).
CASES_BY_DATE_SQL = (
    f"SELECT row_number() OVER (ORDER BY date NULLS FIRST, case_number) AS row_no, case_number, date "
    f"FROM ({LATEST_PER_CASE_SQL}) l"
)

# Read status of every legacy tab.
SCHEMA_GATE_SQL = (
    "SELECT CAST(tab_index AS INTEGER) AS tab_index, tab_title, data_rows, CASE "
    "WHEN " + " OR ".join(
        f"contains(lower(tab_title), '{p}')"
        for p in ["pine creek", "weekly_totals", "monthly_totals", "routes", "main evictors", "all cases", "lit drop"]
    ) + " THEN 'ignored_title' "
    "WHEN data_rows = 0 THEN 'no_rows' "
    "WHEN header IS NULL OR NOT (list_contains(header, 'type') AND list_contains(header, 'case_number') "
    "AND list_contains(header, 'date')) THEN 'missing_columns' ELSE 'read' END AS status FROM ("
    "SELECT tab_index, any_value(tab_title) AS tab_title, count(*) FILTER (WHERE row_index >= 1) AS data_rows, "
    "any_value(cells) FILTER (WHERE row_index = 0) AS header FROM "
    "(SELECT DISTINCT ON (tab_index, row_index) * FROM sheet_rows) r GROUP BY tab_index) t"
)

# County code, year and serial of each distinct requested case number.
CASE_NUMBER_PARTS_SQL = (
    "SELECT \"case\", "
    + ", ".join(
        f"CASE WHEN regexp_matches(\"case\", '^C(\\d{{2}})(\\d{{4}})C(\\d+)$') "
        f"THEN regexp_extract(\"case\", '^C(\\d{{2}})(\\d{{4}})C(\\d+)$', {g}) END AS {name}"
        for g, name in [(1, "county"), (2, "year"), (3, "serial")]
    )
    + " FROM (SELECT DISTINCT \"case\" FROM terminal_pages) t"
)
