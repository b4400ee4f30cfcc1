"""Extraction of docket rows and case records from parsed pages.

Input is the ``tables`` column made by :func:`courtrecs.sources.html.parse_tables`.
All steps here are native expressions (higher-order array functions), so after
the single parse the work stays in the JVM and needs no shuffle until pages are
de-duplicated or matched to docket keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtrecs.functions.history import pack_actions

# Cell classes read from each docket table row, and their output names.
DOCKET_CELL_CLASSES = [
    ("case_no", "case_no"),
    ("center", "center"),
    ("courtroom", "courtroom"),
    ("disposition", "disposition"),
    ("defendant", "defendant"),
    ("date", "date_cell"),
]

# Labels of the case status table, and the columns they fill.
STATUS_LABELS = [("Case Title:", "case_title"), ("Type:", "type"), ("Total:", "total_amount")]

# Reasons a case page cannot be read, in the order they are tested.
REJECT_REASONS = ["no_page", "no_status_table", "repeated_label", "no_plaintiff", "no_defendant", "no_actions"]


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, where the body would otherwise compute it for each element of an array."""
    return F.get(F.transform(F.array(value), body), 0)


# ---------------------------------------------------------------- table selection


def tables_with_class(tables: Column, cls: str) -> Column:
    """Tables whose class list contains ``cls``, in document order."""
    return F.filter(tables, lambda t: F.array_contains(t["classes"], cls))


def first_table_with_class(tables: Column, cls: str) -> Column:
    return F.get(tables_with_class(tables, cls), 0)


def first_table_with_id(tables: Column, table_id: str) -> Column:
    return F.get(F.filter(tables, lambda t: t["id"] == F.lit(table_id)), 0)


def header_map(header: Column, values: Column) -> Column:
    """map(header[i] -> values[i]); when a header name repeats the first one wins."""
    entries = F.transform(header, lambda h, i: F.struct(h.alias("key"), F.get(values, i).alias("value"), i.alias("i")))
    first = F.filter(entries, lambda e: F.array_position(header, e["key"]) == e["i"] + 1)
    return F.map_from_entries(F.transform(first, lambda e: F.struct(e["key"], e["value"])))


def row_texts(row: Column) -> Column:
    return F.transform(row["cells"], lambda c: c["text"])


def _body_rows(table: Column, header: Column) -> Column:
    """Rows after the header whose cell count equals the header's."""
    return F.filter(table["rows"], lambda r: (r["row_idx"] > 0) & (F.size(r["cells"]) == F.size(header)))


def kept_rows(table: Column) -> Column:
    """Rows after the header whose cell count equals the header's, as (row_idx, map)."""

    def maps(t: Column, header: Column) -> Column:
        return F.transform(
            _body_rows(t, header),
            lambda r: F.struct(
                r["row_idx"].alias("row_idx"), bound(row_texts(r), lambda values: header_map(header, values)).alias("cells")
            ),
        )

    return bound(table, lambda t: bound(row_texts(F.get(t["rows"], 0)), lambda header: maps(t, header)))


def kept_row_maps(table: Column) -> Column:
    """Kept rows of a table as header-keyed maps; a missing table gives an empty array."""
    return F.coalesce(F.transform(kept_rows(table), lambda r: r["cells"]), F.array().cast("array<map<string,string>>"))


def kept_row_fields(table: Column, names: list[str]) -> Column:
    """Kept rows of a table as structs of the cells under ``names``, null where the header lacks one; null without the table."""

    def fields(t: Column, header: Column) -> Column:
        places = F.struct(*[F.array_position(header, F.lit(name)).cast("int").alias(name) for name in names])
        return bound(
            places,
            lambda at: F.transform(
                _body_rows(t, header), lambda r: F.struct(*[F.get(r["cells"], at[name] - 1)["text"].alias(name) for name in names])
            ),
        )

    return bound(table, lambda t: bound(row_texts(F.get(t["rows"], 0)), lambda header: fields(t, header)))


# ---------------------------------------------------------------- dockets


def docket_rows(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """One row per <tr> of the page: the text of the first element of each class, else null."""
    outer = F.filter("tables", lambda t: t["outer"])  # which list the rows of nested tables too
    all_rows = F.flatten(
        F.transform(outer, lambda t: F.transform(t["rows"], lambda r: F.struct(r["page_row_idx"].alias("i"), r["cells"].alias("cells"))))
    )
    exploded = parsed.select(*keys, F.explode(all_rows).alias("_r"))
    cells = F.col("_r.cells")
    picks = [
        F.get(F.filter(cells, lambda c: F.array_contains(c["classes"], cls)), 0)["text"].alias(name)
        for cls, name in DOCKET_CELL_CLASSES
    ]
    return exploded.select(*keys, F.col("_r.i").alias("row_idx"), *picks)


# ---------------------------------------------------------------- case pages


def labelled_cells(table: Column, labels: list[str]) -> Column:
    """(label, value) of every td that directly follows (in a row's element order) an element whose text is one of ``labels``."""

    def in_row(r: Column) -> Column:
        pairs = F.transform(r["cells"], lambda c, i: F.struct(c["text"].alias("label"), F.get(r["cells"], i + 1).alias("next")))
        found = F.filter(pairs, lambda p: p["label"].isin(*labels) & (p["next"]["tag"] == F.lit("td")))
        return F.transform(found, lambda p: F.struct(p["label"].alias("label"), p["next"]["text"].alias("value")))

    return F.flatten(F.transform(table["rows"], in_row))


def values_of_label(cells: Column, label: str) -> Column:
    """The values that :func:`labelled_cells` found for one label."""
    return F.transform(F.filter(cells, lambda c: c["label"] == F.lit(label)), lambda c: c["value"])


def labelled_value_hits(table: Column, label: str) -> Column:
    """Values of every td that directly follows (in a row's element order) an element whose text is ``label``."""
    return values_of_label(labelled_cells(table, [label]), label)


def labelled_value(hits: Column) -> Column:
    """One hit gives its value, none gives '', several give null."""
    return F.when(F.size(hits) == 1, F.get(hits, 0)).when(F.size(hits) == 0, F.lit(""))


def _joined(rows: Column, field: str, sep: str) -> Column:
    return F.array_join(F.transform(rows, lambda m: F.coalesce(m[field], F.lit(""))), sep)


def _has_role(role: str) -> Callable[[Column], Column]:
    return lambda m: m["Party Type"] == F.lit(role)


def packed_parties(plaintiffs: Column, defendants: Column) -> dict[str, Column]:
    """The four packed party columns from the rows of each side in page order."""
    return {
        "plaintiff": _joined(plaintiffs, "Name", ", "),
        "defendant": _joined(defendants, "Name", "| "),
        "plaintiff_attorney": _joined(plaintiffs, "Attorney Name", ", "),
        "defendant_attorney": _joined(defendants, "Attorney Name", ", "),
    }


def party_columns(party_rows: Column, null_when_empty: bool = False) -> dict[str, Column]:
    """The four packed party columns from party rows in page order."""
    plaintiffs, defendants = (F.filter(party_rows, _has_role(role)) for role in ("PLAINTIFF", "DEFENDANT"))
    packed = packed_parties(plaintiffs, defendants)
    if not null_when_empty:
        return packed
    return {name: F.when(F.size(plaintiffs if "plaintiff" in name else defendants) > 0, value) for name, value in packed.items()}


def case_page_parts(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Per page: labelled status cells, plaintiffs and defendants of all party tables, action rows of the first actions table."""
    status = first_table_with_class(F.col("tables"), "status")
    party_rows = F.flatten(
        F.transform(tables_with_class(F.col("tables"), "party"), lambda t: kept_row_fields(t, ["Party Type", "Name", "Attorney Name"]))
    )
    actions = first_table_with_class(F.col("tables"), "actions")
    return parsed.select(
        *keys,
        bound(
            status, lambda t: F.struct(t.isNotNull().alias("found"), labelled_cells(t, [label for label, _ in STATUS_LABELS]).alias("cells"))
        ).alias("_status"),
        bound(
            party_rows,
            lambda rows: F.struct(*[F.filter(rows, _has_role(role)).alias(role) for role in ("PLAINTIFF", "DEFENDANT")]),
        ).alias("_parties"),
        kept_row_fields(actions, ["Act Date", "Description", "Status"]).alias("_action_rows"),
    )


def case_records(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Core case columns and a reject reason (null when readable) for each page.

    ``keys`` are the request columns passed through (page_id, case_number, date,
    room, fetched_at). Texts are untrimmed with entities decoded.
    """
    parts = case_page_parts(parsed, keys)
    plaintiffs, defendants = F.col("_parties.PLAINTIFF"), F.col("_parties.DEFENDANT")
    parties = packed_parties(plaintiffs, defendants)
    hits = {name: values_of_label(F.col("_status.cells"), label) for label, name in STATUS_LABELS}
    with_hits = parts.select(*keys, "_status", "_parties", "_action_rows", *[h.alias(f"_hits_{name}") for name, h in hits.items()])
    repeated = F.lit(False)
    for name in hits:
        repeated = repeated | (F.size(F.col(f"_hits_{name}")) > 1)
    reason = (
        F.when(~F.col("_status.found"), "no_status_table")
        .when(repeated, "repeated_label")
        .when(F.size(plaintiffs) == 0, "no_plaintiff")
        .when(F.size(defendants) == 0, "no_defendant")
        .when(F.coalesce(F.size("_action_rows"), F.lit(0)) <= 0, "no_actions")
    )
    return with_hits.select(
        *keys,
        *[labelled_value(F.col(f"_hits_{name}")).alias(name) for name in hits],
        *[parties[name].alias(name) for name in ("plaintiff", "defendant", "plaintiff_attorney", "defendant_attorney")],
        F.coalesce(pack_actions(F.col("_action_rows")), F.lit("")).alias("action_history"),
        reason.alias("reject_reason"),
    )


def class_table_rows(parsed: DataFrame, keys: list[str], classes: list[str] = ("party", "actions")) -> DataFrame:
    """Header-keyed rows of every table of each class; table_idx counts that class's tables from 0."""
    def tagged(cls: str):
        return lambda t, i: F.struct(F.lit(cls).alias("table_class"), i.alias("table_idx"), kept_rows(t).alias("rows"))

    per_class = [F.transform(tables_with_class(F.col("tables"), cls), tagged(cls)) for cls in classes]
    tables = parsed.select(*keys, F.explode(F.concat(*per_class)).alias("_t"))
    rows = tables.select(*keys, "_t.table_class", "_t.table_idx", F.explode("_t.rows").alias("_r"))
    return rows.select(*keys, "table_class", "table_idx", F.col("_r.row_idx").alias("row_idx"), F.col("_r.cells").alias("cells"))


def clean_cell_text(text: Column) -> Column:
    """White-space runs collapsed to one space, then trimmed."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def id_table_row_maps(tables: Column, table_id: str) -> Column:
    """Rows of the first table with ``table_id`` as (row_idx, header-keyed map); null without the table."""
    table = first_table_with_id(tables, table_id)

    def texts(r: Column) -> Column:
        cells = F.filter(r["cells"], lambda c: c["tag"].isin("td", "th"))
        return F.transform(cells, lambda c: clean_cell_text(c["text_br"]))

    header = texts(F.get(table["rows"], 0))
    later = F.filter(table["rows"], lambda r: (r["row_idx"] > 0) & (F.size(texts(r)) == F.size(header)))
    return F.transform(later, lambda r: F.struct(r["row_idx"].alias("row_idx"), header_map(header, texts(r)).alias("cells")))


def id_table_rows(parsed: DataFrame, keys: list[str], table_id: str) -> DataFrame:
    """Rows of the first table with ``table_id``: td/th cells only, text cleaned, <br> as a space."""
    exploded = parsed.select(*keys, F.explode(id_table_row_maps(F.col("tables"), table_id)).alias("_r"))
    return exploded.select(*keys, F.col("_r.row_idx").alias("row_idx"), F.col("_r.cells").alias("cells"))
