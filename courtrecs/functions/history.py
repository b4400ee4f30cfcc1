"""Action histories: packing page rows into text, parsing text back into entries,
and the outcome flags computed from the entries.

A packed history is ``"<Act Date>|<Description>|<Status>, <Act Date>|..."``.
Descriptions may themselves contain commas (``Dismissed, With Prejudice``), so
entries are split only at a comma that is followed by an optional date-like
token and then a pipe.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entry separator: a comma, optional blanks, an optional date-like token, then a pipe.
ENTRY_SEPARATOR = r",(?=\s*(?:\d{1,4}[/-]\d{1,2}[/-]\d{1,4}[^|,]*)?\|)"

# Formats an act date may take; anything else leaves the entry undated.
ACT_DATE_FORMATS = ["M/d/yyyy", "M/d/yyyy h:mm a"]

# Normalized action names the outcome flags look for.
WRIT_ACTION = "WRITOFRESTITUTION"
DISMISSAL_ACTIONS = ["DISMISSEDWITHPREJUDICE", "DISMISSEDWITHOUTPREJUDICE"]

ENTRY_TYPE = "array<struct<pos:int,act_date_text:string,ts:timestamp,description:string,status:string,action:string>>"


def normalize_action(description: Column) -> Column:
    """Keep only Unicode letters and digits, upper-cased."""
    return F.upper(F.regexp_replace(description, r"[^\p{L}\p{N}]", ""))


def parse_act_date(text: Column) -> Column:
    """Read act-date text as a timestamp, null when no format matches."""
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in ACT_DATE_FORMATS])


def parse_history(history: Column) -> Column:
    """Packed history text -> array of entries (pos, act_date_text, ts, description, status, action).

    Pieces without exactly three pipe-separated fields are skipped; ``pos``
    numbers the kept pieces from 0 in text order. Null or '' gives an empty array.
    """
    pieces = F.split(F.coalesce(history, F.lit("")), ENTRY_SEPARATOR, -1)
    fields = F.filter(
        F.transform(pieces, lambda p: F.split(p, r"\|", -1)),
        lambda f: F.size(f) == 3,
    )

    def entry(f: Column, i: Column) -> Column:
        date_text = F.trim(f[0])
        return F.struct(
            i.cast("int").alias("pos"),
            date_text.alias("act_date_text"),
            parse_act_date(date_text).alias("ts"),
            f[1].alias("description"),
            f[2].alias("status"),
            normalize_action(f[1]).alias("action"),
        )

    return F.transform(fields, entry)


def outcome_entries(history: Column) -> Column:
    """The entries that decide the outcome flags, writs and dismissals, as (ts, action); no other act date is read."""
    pieces = F.split(F.coalesce(history, F.lit("")), ENTRY_SEPARATOR, -1)
    fields = F.filter(F.transform(pieces, lambda p: F.split(p, r"\|", -1)), lambda f: F.size(f) == 3)
    named = F.transform(fields, lambda f: F.struct(f[0].alias("date_text"), normalize_action(f[1]).alias("action")))
    return F.transform(
        F.filter(named, lambda e: e["action"].isin(WRIT_ACTION, *DISMISSAL_ACTIONS)),
        lambda e: F.struct(parse_act_date(F.trim(e["date_text"])).alias("ts"), e["action"].alias("action")),
    )


def writ_flag(entries: Column) -> Column:
    """True when some entry's action is exactly the writ of restitution."""
    return F.coalesce(F.exists(entries, lambda e: e["action"] == F.lit(WRIT_ACTION)), F.lit(False))


def last_writ_time(entries: Column) -> Column:
    """Latest dated writ entry, null when no writ entry has a date."""
    return F.array_max(
        F.transform(
            F.filter(entries, lambda e: (e["action"] == F.lit(WRIT_ACTION)) & e["ts"].isNotNull()),
            lambda e: e["ts"],
        )
    )


def evicted_flag(entries: Column) -> Column:
    """A writ stands when no dismissal is dated at or after the latest dated writ.

    Undated entries never compare, so an undated writ alone stands.
    """
    last_writ = last_writ_time(entries)
    cancelled = F.exists(
        entries,
        lambda e: e["action"].isin(*DISMISSAL_ACTIONS) & (e["ts"] >= last_writ),
    )
    return writ_flag(entries) & ~F.coalesce(cancelled, F.lit(False))


def actions_by_time(entries: Column) -> Column:
    """Entries ordered by ts ascending (undated last), ties by pos, as (ts, action, status)."""
    keyed = F.transform(
        entries,
        lambda e: F.struct(
            e["ts"].isNull().alias("undated"),
            e["ts"].alias("ts"),
            e["pos"].alias("pos"),
            e["action"].alias("action"),
            e["status"].alias("status"),
        ),
    )
    return F.transform(
        F.sort_array(keyed),
        lambda k: F.struct(k["ts"].alias("ts"), k["action"].alias("action"), k["status"].alias("status")),
    )


def pack_actions(actions: Column, date_key: str = "Act Date") -> Column:
    """Action rows (maps keyed by header, in page order) -> packed history text.

    Rows are sorted by the act-date text (code point order, ties in page
    order); each becomes ``date|description|status`` and entries are joined
    with ', '. Nothing is escaped; missing cells become ''.
    """
    indexed = F.transform(
        actions,
        lambda m, i: F.struct(
            F.coalesce(m[date_key], F.lit("")).alias("d"),
            i.alias("i"),
            F.concat_ws(
                "|",
                F.coalesce(m[date_key], F.lit("")),
                F.coalesce(m["Description"], F.lit("")),
                F.coalesce(m["Status"], F.lit("")),
            ).alias("text"),
        ),
    )
    return F.array_join(F.transform(F.sort_array(indexed), lambda s: s["text"]), ", ")
