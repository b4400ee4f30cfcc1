"""Finding credentials in texts: strong patterns, and weak parts that only count beside their complement.

A credential often comes in parts: who (an access identifier), what (a secret) and where (an endpoint).
Some parts give themselves away. Others, such as a user name or a long random-looking value, are reported only if a part that
completes them lies within the same stretch of text. All of it is expressions over the
text's own row, so nothing is shuffled, and a document with many parts costs no other one anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtrecs.tables import read_table

# Characters between the starts of two parts that may belong together.
SCOPE = 200

# Strong patterns, reported wherever they match: kind, pattern, group whose length counts, least length.
STRONG = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
# Weak patterns, reported only beside a complement; each match has at least 8 characters.
WEAK = [
    ("login", r"""(?i:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@+-]{3,})""", 0, 8),
    ("value", r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z0-9+/_.=-]{20})(?=[a-z0-9+/_.=-]*[A-Z])(?=[A-Z0-9+/_.=-]*[a-z])(?=[A-Za-z+/_.=-]*[0-9])[A-Za-z0-9+/_.=-]+", 0, 20),
    ("endpoint", r"(?:https?|ftp|jdbc:[a-z0-9]{2,20}|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s\"'<>]+", 0, 8),
]
KINDS = [kind for kind, *_ in STRONG + WEAK]
# What a kind is part of: who, what or where. Parts of different sorts complete each other.
SORTS = {"access": "who", "login": "who", "assign": "what", "hex": "what", "value": "what", "endpoint": "where"}

# No more parts than this start within a scope on either side: each has 8 characters, and those of a kind do not overlap.
_NEAR = (SCOPE // 8 + 1) * len(KINDS)
_CHUNK = 512


def _matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """``(start, rank, end)`` of the matches of a pattern whose group is long enough, in code points.

    The text before each match and the match itself are walked once, adding up their lengths. Spans are gathered in chunks, so
    that a long list is not copied for every match.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    sizes = F.transform(
        F.filter(pieces, lambda p: p["match"].isNotNull()),
        lambda p: F.struct(
            F.length(p["gap"]).alias("gap"),
            F.length(p["match"]).alias("size"),
            (F.length(F.regexp_extract(p["match"], pattern, group) if group else p["match"]) >= least).alias("enough"),
        ),
    )
    spans = "array<struct<start:int,rank:int,end:int>>"

    def walk(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + piece["size"]
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end")))
        full = F.size(state["open"]) >= _CHUNK
        return F.struct(
            end.alias("at"),
            F.when(full, F.concat(state["done"], F.array(state["open"]))).otherwise(state["done"]).alias("done"),
            F.concat(F.when(full, F.array().cast(spans)).otherwise(state["open"]), F.when(piece["enough"], span).otherwise(F.array().cast(spans))).alias("open"),
        )

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{spans}>").alias("done"), F.array().cast(spans).alias("open"))
    found = F.aggregate(sizes, begin, walk, lambda state: F.concat(F.flatten(state["done"]), state["open"]))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(spans))  # most texts are read once, and have none


def find_credentials(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the array ``credentials`` of ``(start, end, kind)`` in front of what it had.

    Positions are code points from 0, ends are exclusive, and spans are sorted by start, then in the order of ``KINDS``.
    Strong kinds are ``assign`` (a value given to a password, token or key), ``access`` (a cloud access id) and
    ``hex``. ``login``, ``value`` (a random-looking string) and ``endpoint`` are reported if a part of
    another sort starts within ``SCOPE`` characters, unless they lie in a strong part. Null and empty texts have none. Rows
    are searched one by one, so repeated rows and ids do not matter.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    parts = docs.withColumn("_parts", F.sort_array(F.concat(*[_matches(whole, *kind) for kind in STRONG + WEAK])))
    sort = F.array(*[F.lit(SORTS[k]) for k in KINDS])

    def completed(part: Column, i: Column) -> Column:
        around = F.slice("_parts", F.greatest(i + 1 - _NEAR, F.lit(1)), 2 * _NEAR + 1)
        near = F.filter(around, lambda o: F.abs(o["start"] - part["start"]) <= SCOPE)
        def meets(o: Column) -> Column:
            return (o["start"] < part["end"]) & (part["start"] < o["end"])

        covered = F.exists(near, lambda o: (o["rank"] < len(STRONG)) & meets(o))
        return ~covered & F.exists(near, lambda o: (F.get(sort, o["rank"]) != F.get(sort, part["rank"])) & ~meets(o))

    kept = F.filter("_parts", lambda part, i: (part["rank"] < len(STRONG)) | completed(part, i))
    kinds = F.array(*map(F.lit, KINDS))
    spans = F.transform(kept, lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"), F.get(kinds, p["rank"]).alias("kind")))
    return parts.select(spans.alias("credentials"), *[F.col(f"`{c}`") for c in docs.columns])


def find_credentials_job(spark, tables_dir: str) -> DataFrame:
    """Credentials of all documents: counts of the strong kinds, a digest of their places, and all spans as text."""
    found = find_credentials(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("credentials", lambda s: s["kind"].isin(*kinds))

    strong = [kind for kind, *_ in STRONG]
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in strong]
    base = joined(of(*strong))
    return found.select("doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"), joined(F.col("credentials")).alias("spans"))
