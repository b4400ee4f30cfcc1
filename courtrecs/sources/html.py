"""Landed HTML pages -> a nested column of their tables.

This is the one Python stage of the library. A ``mapInArrow`` pass finds the
tags of each page with one compiled expression and emits, per page::

    tables: array<struct<
        table_idx int,                 -- document order of the <table> start tag
        id string, classes array<string>,
        outer boolean,                 -- whether no other table lists its rows too
        rows array<struct<
            row_idx int,               -- index among the table's <tr> descendants
            page_row_idx int,          -- index among all <tr> of the page
            cells array<struct<tag string, classes array<string>,
                               text string,      -- full descendant text, entities decoded
                               text_br string>>  -- the same with <br> read as a space
        >>>>

``cells`` lists *all* descendant elements of the row in document order, so
``<td><b>x</b></td>`` contributes two cells; selections of td/th only are made
later with native expressions. Everything after the parse (selecting tables by
class or id, header mapping, label lookup) is plain Spark SQL over this column.

The parse is a narrow map: it needs no shuffle, runs where the pages are read,
and drops the HTML text so that no later shuffle carries it.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from html import unescape

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Ship this module's parser to executors by value, so they need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements that never have content or an end tag.
VOID_TAGS = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"]
)

_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""  # quoted values may hold any sign

# What stands between texts: a comment or declaration, an element of raw text up to its end tag, or a tag.
# Like the plain elements below it is matched from after its "<", so that this sign alone is searched for.
_MARKUP = (
    rf"""(!--.*?-->|[!?][^>]*>|(?ai:script)(?=[\s/>]){_ATTRIBUTES}>(?:(?!(?i:</script)).)*+|(?ai:style)(?=[\s/>]){_ATTRIBUTES}>"""
    rf"""(?:(?!(?i:</style)).)*+|/?[a-zA-Z][^\s/>]*{_ATTRIBUTES}>)"""
)
# Most cells hold text alone: such an element is found whole, as start tag, name and text, and needs no look at what is open.
_PLAIN_ELEMENT = r"""((t[dh]|b|a|span)(?:>|\s(?:[^<>"']++|"[^<>"]*+"|'[^<>']*+')*+(?<!/)>))([^<]*+)</\2>"""
_PIECES = re.compile(f"<(?:{_PLAIN_ELEMENT}|{_MARKUP})", re.DOTALL)
_TAG = re.compile(rf"(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})>")
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")

CELL_TYPE = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("classes", T.ArrayType(T.StringType())),
        T.StructField("text", T.StringType()),
        T.StructField("text_br", T.StringType()),
    ]
)
CELL_FIELDS = tuple(CELL_TYPE.names)


def tables_type(cell_fields: Sequence[str] = CELL_FIELDS) -> T.ArrayType:
    """The type of ``tables`` whose cells have these fields."""
    row = T.StructType(
        [
            T.StructField("row_idx", T.IntegerType()),
            T.StructField("page_row_idx", T.IntegerType()),
            T.StructField("cells", T.ArrayType(T.StructType([CELL_TYPE[name] for name in cell_fields]))),
        ]
    )
    table = T.StructType(
        [
            T.StructField("table_idx", T.IntegerType()),
            T.StructField("id", T.StringType()),
            T.StructField("classes", T.ArrayType(T.StringType())),
            T.StructField("outer", T.BooleanType()),
            T.StructField("rows", T.ArrayType(row)),
        ]
    )
    return T.ArrayType(table)


# Bytes of HTML parsed into one Arrow batch: what a worker holds does not grow with the number of pages.
_SLICE = 1 << 20


# What a piece of markup does: nothing, end an element, start one, or be one without content.
_SKIP, _END, _START, _WHOLE = range(4)


class _Markup(dict):
    """What each piece of markup means, read once as pages of one site repeat it: what it does, tag, id, classes and raw text."""

    def __missing__(self, piece: str) -> tuple:
        found = _TAG.match(piece)
        meaning = self[piece] = self._read(*found.groups(), piece[found.end() :]) if found else (_SKIP, "", None, [], "")
        return meaning

    @staticmethod
    def _read(slash: str, tag: str, attributes: str, raw: str) -> tuple:
        tag = tag.lower()
        if slash:
            return _SKIP if tag in VOID_TAGS else _END, tag, None, [], ""
        found: dict[str, str] = {}
        for name, value in _ATTRIBUTE.findall(attributes):
            found.setdefault(name.lower(), unescape(value[1:-1] if value[:1] in ("'", '"') else value))
        whole = tag in VOID_TAGS or attributes.endswith("/")
        return _WHOLE if whole else _START, tag, found.get("id"), found.get("class", "").split(), raw


class _Columns:
    """The tables of several pages as flat columns, as nested Python values would take many times the room of the pages."""

    def __init__(self) -> None:
        self.markup = _Markup()
        self.pages: list[int | None] = []  # where the tables of each page start; null for a page without text
        self.table_idx, self.ids, self.outer, self.table_classes, self.table_rows = [], [], [], [], [0]
        self.row_idx, self.page_row_idx, self.row_cells = [], [], [0]
        self.tags, self.cell_classes, self.texts, self.texts_br = [], [], [], []

    def add(self, html: str) -> None:
        """Append the tables of a page.

        The elements of a row, and the rows of a table, are those that start while it is open: a run of the page's
        elements or rows, however these are nested. An element's text is a run of the page's chunks of text.
        """
        markup = self.markup
        tags, classes, texts, texts_br = [], [], [], []  # of each element inside a row
        rows: list[list] = []  # first element and the one after the last, and whether no table holds the row
        tables: list[list] = []  # id, classes, outer, first row and the one after the last
        chunks, chunks_br = [], []  # texts inside rows, plain and with <br> as a space
        stack: list[tuple] = []  # open elements: tag, element, its first chunk, breaks before it, row, table
        open_rows = open_tables = breaks = 0

        def close() -> None:
            nonlocal open_rows, open_tables
            _, cell, start, before, row, table = stack.pop()
            if cell is not None:
                texts[cell] = text = chunks[start] if len(chunks) == start + 1 else "".join(chunks[start:])
                texts_br[cell] = text if breaks == before else "".join(chunks_br[start:])
            if row is not None:
                row[1] = len(tags)
                open_rows -= 1
            if table is not None:
                table[4] = len(rows)
                open_tables -= 1

        # Texts take turns with plain elements (start tag, name, text) or other markup.
        pieces = [*_PIECES.split(html), None, None, None, ""]
        for text, start_tag, content, piece in zip(pieces[::5], pieces[1::5], pieces[3::5], pieces[4::5]):
            if text and open_rows:
                text = unescape(text) if "&" in text else text
                chunks.append(text)
                chunks_br.append(text)
            if start_tag is not None:
                if open_rows:
                    content = unescape(content) if "&" in content else content
                    _, tag, _, marks, _ = markup[start_tag]
                    tags.append(tag)
                    classes.append(marks)
                    texts.append(content)
                    texts_br.append(content)
                    chunks.append(content)
                    chunks_br.append(content)
                continue
            action, tag, name, marks, raw = markup[piece]
            if action == _END:
                if stack and stack[-1][0] == tag:
                    close()
                elif any(element[0] == tag for element in stack):  # an end tag that matches nothing is ignored
                    while stack[-1][0] != tag:
                        close()
                    close()
            elif action:
                cell = row = table = None
                if open_rows:
                    cell = len(tags)
                    tags.append(tag)
                    classes.append(marks)
                    texts.append("")
                    texts_br.append("")
                start, before = len(chunks), breaks
                if tag == "table":
                    table = [name, marks, not open_tables, len(rows), None]
                    tables.append(table)
                    open_tables += 1
                elif tag == "tr":
                    row = [len(tags), None, not open_tables]
                    rows.append(row)
                    open_rows += 1
                elif tag == "br" and open_rows:
                    breaks += 1
                    chunks.append("")
                    chunks_br.append(" ")
                stack.append((tag, cell, start, before, row, table))
                if action == _WHOLE:
                    close()
                if raw and open_rows:
                    chunks.append(raw)
                    chunks_br.append(raw)
        while stack:
            close()

        def add_table(name: str | None, marks: list[str], outer: bool, found: list[int] | range) -> None:
            self.table_idx.append(len(self.table_idx) - self.pages[-1])
            self.ids.append(name)
            self.table_classes.append(marks)
            self.outer.append(outer)
            self.row_idx.extend(range(len(found)))
            self.page_row_idx.extend(found)
            for i in found:
                first, end, _ = rows[i]
                self.tags += tags[first:end]
                self.cell_classes += classes[first:end]
                self.texts += texts[first:end]
                self.texts_br += texts_br[first:end]
                self.row_cells.append(len(self.tags))
            self.table_rows.append(len(self.row_idx))

        self.pages.append(len(self.table_idx))
        for name, marks, outer, first, end in tables:
            add_table(name, marks, outer, range(first, end))
        # Rows without a table come last, under a table that no id or class names.
        stray = [i for i, row in enumerate(rows) if row[2]]
        if stray:
            add_table(None, [], True, stray)

    def to_arrow(self, cell_fields: Sequence[str] = CELL_FIELDS) -> pa.Array:
        def struct(**columns: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(list(columns.values()), list(columns))

        def lists(starts: list[int | None], values: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), values)

        names, text, number = pa.list_(pa.string()), pa.string(), pa.int32()
        columns = {"tag": (self.tags, text), "classes": (self.cell_classes, names), "text": (self.texts, text), "text_br": (self.texts_br, text)}
        cells = struct(**{name: pa.array(*columns[name]) for name in cell_fields})
        rows = struct(
            row_idx=pa.array(self.row_idx, number), page_row_idx=pa.array(self.page_row_idx, number), cells=lists(self.row_cells, cells)
        )
        tables = struct(
            table_idx=pa.array(self.table_idx, number),
            id=pa.array(self.ids, text),
            classes=pa.array(self.table_classes, names),
            outer=pa.array(self.outer, pa.bool_()),
            rows=lists(self.table_rows, rows),
        )
        return lists([*self.pages, len(self.table_idx)], tables)


def _tables_of(pages: list[str | None], cell_fields: Sequence[str] = CELL_FIELDS) -> pa.Array:
    columns = _Columns()
    for html in pages:
        if html is None:
            columns.pages.append(None)
        else:
            columns.add(html)
    return columns.to_arrow(cell_fields)


def parse_tables_text(html: str | None) -> list[dict] | None:
    """Tables of one page as plain Python values (also used by tests)."""
    return _tables_of([html])[0].as_py()


def _page_slices(html: pa.Array) -> Iterator[tuple[int, int]]:
    """First row and number of rows of each run of pages with at most ``_SLICE`` bytes; a longer page is a run of its own."""
    first, size = 0, 0
    for i, length in enumerate(pc.fill_null(pc.binary_length(html), 0).to_pylist()):
        if i > first and size + length > _SLICE:
            yield first, i - first
            first, size = i, 0
        size += length
    if len(html) > first:
        yield first, len(html) - first


def table_batches(html_col: str, keep: list[str], cell_fields: Sequence[str] = CELL_FIELDS):
    """Parse Arrow batches of pages, a slice at a time, into batches of the ``keep`` columns and ``tables``."""

    def run(batches):
        for batch in batches:
            for first, rows in _page_slices(batch.column(html_col)):
                part = batch.slice(first, rows)
                tables = _tables_of(part.column(html_col).to_pylist(), cell_fields)
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in keep), tables], names=keep + ["tables"])

    return run


def parse_tables(
    df: DataFrame, html_col: str = "html", keep: list[str] | None = None, cell_fields: Sequence[str] = CELL_FIELDS
) -> DataFrame:
    """Replace ``html_col`` by the nested ``tables`` column; other columns pass through.

    ``keep`` limits the pass-through columns and ``cell_fields`` the fields of a cell
    (select only what later steps need, so the Python stage moves as little as possible).
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c != html_col]
    src = df.select(*keep, html_col)
    out_schema = T.StructType([f for f in src.schema.fields if f.name != html_col] + [T.StructField("tables", tables_type(cell_fields))])
    return src.mapInArrow(table_batches(html_col, keep, cell_fields), out_schema)
