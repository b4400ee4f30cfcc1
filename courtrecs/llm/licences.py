"""Licences of pages: statements matched to templates, and inheritance down the directories.

Runs of words are compared with short notices by the cosine of their TF-IDF vectors. A
page whose header is such a statement, or that has one and is named as a licence
file, holds for its directory and all below it; a page without a statement of its own takes the
licence of the nearest directory above it that has one.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtrecs.session import shared_root
from courtrecs.tables import read_table

# How each licence is usually named in a header or notice.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style 3-Clause license.",
    "MPL-2.0": "Subject to the terms of the Mozilla Public License, version 2.0.",
    "CC-BY-4.0": "Licensed under a Creative Commons Attribution 4.0 International License, CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}
# Other common wordings.
OTHER_NOTICES = [
    ("Apache-2.0", "Released under the Apache 2.0 License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0", "Released under the GNU GPL v3."),
    ("GPL-3.0", "Licensed under the GNU General Public License v3.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License 2.0."),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]
# What full texts begin with, or what only they hold.
TEXT_PASSAGES = [
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior "
        "written permission",
    ),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License By exercising the Licensed Rights (defined below)"),
    (
        "CC-BY-NC-4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International Public License By exercising the Licensed Rights (defined below)",
    ),
]
# Words of notices that do not tell one licence from another. All others of a notice must stand in a statement.
PLAIN_WORDS = set(
    "a by code governed international is license licensed of released source subject terms the this to under use version work".split()
)
LEAST_COSINE = 0.7


def terms(text: Column) -> Column:
    """Lower-case words and numbers; a version such as 2.0, a hyphenated name and a code such as CC BY-NC stay whole."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\bcc by(?:-[a-z]+)*|[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


# Tags that end a line; all others stand within one.
_BLOCKS = (
    "address|article|aside|blockquote|body|br|caption|center|dd|details|dialog|dir|div|dl|dt|fieldset|figcaption|figure|footer|form|"
    "h[1-6]|head|header|hgroup|hr|html|legend|li|main|menu|nav|ol|optgroup|option|p|pre|section|summary|table|tbody|td|tfoot|th|thead|"
    "title|tr|ul"
)


def page_lines(html: Column) -> Column:
    """The lines of a page as it is shown: cut at block tags and line breaks, without scripts, styles and comments."""
    inline = rf"</?(?!(?:{_BLOCKS})[\s/>])[a-z!?][^>]*>"
    bare = F.regexp_replace(html, rf"(?is)<script.*?</script>|<style.*?</style>|<!--.*?-->|{inline}", "")
    return F.filter(F.transform(F.split(bare, r"(?i)</?[a-z][^>]*>|\n"), F.trim), lambda line: line != "")


def page_directory(url: Column) -> Column:
    """Host and folders of an address, without scheme, query and last name."""
    path = F.regexp_replace(url, r"(?i)^[a-z]+://|[?#].*$|/+$", "")
    return F.lower(F.regexp_replace(path, r"/[^/]*$", ""))


def names_licence_file(url: Column) -> Column:
    """Whether the last name of an address is that of a licence file: LICENSE, COPYING.txt, licence.html, LICENSE-MIT."""
    path = F.regexp_replace(F.regexp_replace(url, r"[?#].*$", ""), r"/+$", "")
    return path.rlike(r"(?i)/(?:licen[cs]es?|copying)(?:[-_.][^/]*)?$")


def page_counts(pages: DataFrame) -> DataFrame:
    """``(term, count)``: how many pages hold each word. An empty term counts the pages that are not null."""
    held = F.array_distinct(terms(F.array_join(page_lines(F.col("html")), "\n")))
    return pages.select(F.explode(F.concat(held, F.array(F.lit("")))).alias("term")).groupBy("term").count()


def rarity(pages: int, count: Column) -> Column:
    """The weight of a word that so many of all pages hold."""
    return F.log(F.lit(pages + 1.0) / (F.coalesce(count, F.lit(0)) + 1)) + 1


def may_state(names: list[str], power: dict[str, float], length: float) -> Column:
    """Whether ``text`` has all names of a notice, and one of the words without which the others are too light."""
    needed, total = [], 0.0
    for term, own in sorted(power.items(), key=lambda x: x[1]):
        total += own
        if math.sqrt(total) >= 0.999 * LEAST_COSINE * length:
            needed.append(term)
    text = F.col("text")
    return reduce(and_, (text.contains(w) for w in names), reduce(or_, (text.contains(w) for w in needed), F.lit(False)))


def licence_statements(pages: DataFrame, notices: list[tuple[str, str]]) -> DataFrame:
    """``(page_id, licence, similarity, in_header)``: the most similar statement of each page that has one.

    A notice is compared with every run of words that starts with a word of the notice and holds all that
    name its licence, so that what stands before and after a statement does not count. A statement may go on
    over several lines; one that starts in the first line is in the header.
    """
    counts = page_counts(pages).checkpoint()
    texts = pages.sparkSession.createDataFrame([(k, *n) for k, n in enumerate(notices)], "notice int, licence string, text string")
    held = texts.select("notice", "licence", terms(F.col("text")).alias("own"))
    held = held.withColumn("names", F.array_except("own", F.array(*map(F.lit, sorted(PLAIN_WORDS))))).checkpoint()
    total = counts.where("term = ''").first()
    n_pages = total["count"] if total else 0
    in_notice = held.select("notice", "names", F.explode("own").alias("term")).groupBy("notice", "names", "term")
    in_notice = in_notice.agg(F.count("*").alias("times")).join(counts, "term", "left")
    in_notice = in_notice.select(
        "notice", "term", "times", F.array_contains("names", F.col("term")).alias("names_it"), rarity(n_pages, F.col("count")).alias("weight")
    ).checkpoint()
    power = (F.col("times") * F.col("weight")) ** 2
    lengths = in_notice.groupBy("notice").agg(
        F.sqrt(F.sum(power)).alias("length"), F.map_from_entries(F.collect_list(F.struct("term", power))).alias("power")
    )
    held = held.join(lengths, "notice").checkpoint()

    # Pages that may hold a statement, found by their letters before any text is cut into words.
    named = reduce(or_, (may_state(r.names, r.power, r.length) for r in held.collect()), F.lit(False))
    # Exploding the one text keeps the filter from computing it once for each word.
    texts = pages.select("page_id", F.explode(F.array(F.array_join(page_lines(F.lower("html")), "\n"))).alias("text")).where(named)
    header = F.size(terms(F.substring_index("text", "\n", 1)))
    texts = texts.select("page_id", terms(F.col("text")).alias("words"), header.alias("header")).where(F.size("words") > 0)
    texts = texts.join(F.broadcast(held), F.size(F.array_except("names", "words")) == 0)
    # Among words of equal weight, a longer run cannot reach the least cosine.
    longest = F.ceil(F.size("own") / LEAST_COSINE**2).cast("int")
    def may_start(i: Column) -> Column:
        # The cosine is at most the share of the notice's length that its words in the run have.
        run = F.slice("words", i, longest)
        shared = F.aggregate(F.array_intersect("own", run), F.lit(0.0), lambda s, t: s + F.element_at("power", t))
        starts = F.array_contains("own", F.element_at("words", i)) & (F.size(F.array_except("names", run)) == 0)
        return starts & (F.sqrt(shared) >= 0.999 * LEAST_COSINE * F.col("length"))

    runs = texts.withColumn("start", F.explode(F.filter(F.sequence(F.lit(1), F.size("words")), may_start)))
    runs = runs.withColumn("run", F.slice("words", F.col("start"), longest)).withColumn("in_header", F.col("start") <= F.col("header"))
    runs = runs.select("page_id", "in_header", "notice", "licence", "run", F.xxhash64("notice", "run").alias("key")).checkpoint()

    # Each wording once: the cosine of all its beginnings, from sums over the words so far.
    words = runs.select("key", "notice", "run").dropDuplicates(["key"]).select("key", "notice", F.posexplode("run").alias("at", "term"))
    words = words.join(counts, "term", "left").withColumn("weight", rarity(n_pages, F.col("count")))
    words = words.join(F.broadcast(in_notice.drop("weight")), ["notice", "term"], "left").repartition("key")
    again = F.row_number().over(Window.partitionBy("key", "term").orderBy("at"))
    words = words.withColumn("again", again)
    so_far = Window.partitionBy("key").orderBy("at")
    square = F.col("weight") ** 2
    sums = words.select(
        "key",
        "notice",
        F.sum(square * F.coalesce("times", F.lit(0))).over(so_far).alias("common"),
        F.sum(square * (2 * F.col("again") - 1)).over(so_far).alias("square"),
        F.count(F.when(F.col("names_it") & (F.col("again") == 1), 1)).over(so_far).alias("named"),
    )
    wanted = held.select("notice", "length", F.size("names").alias("names"))
    cosine = F.least(F.lit(1.0), F.col("common") / F.sqrt("square") / F.col("length"))
    scored = sums.join(F.broadcast(wanted), "notice").where("named = names").groupBy("key").agg(F.max(cosine).alias("similarity"))
    found = runs.join(scored.where(F.col("similarity") >= LEAST_COSINE), "key")
    best = found.groupBy("page_id").agg(F.max(F.struct("similarity", "licence")).alias("best"), F.max("in_header").alias("in_header"))
    return best.select("page_id", "best.licence", "best.similarity", "in_header")


def licences(pages: DataFrame, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """The licence of each row of ``pages(page_id, url, html)``.

    Returns ``page_id``, ``directory``, ``licence``, ``similarity`` of the page's own statement, and
    ``licensed_by``: the page itself (``page``), a directory, or null where neither has a licence. In
    a directory with several licence files the licence that most of them name holds, of equals
    the first by name. A null or empty page has no statement but may inherit; a null
    url has no directory. A null page_id has no statement of its own, and rows that repeat a page_id share theirs.
    """
    shared_root(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    notices = sorted(templates.items()) + [n for n in OTHER_NOTICES + TEXT_PASSAGES if n[0] in templates]
    own = licence_statements(rows, notices).checkpoint()
    at = rows.select("page_id", page_directory(F.col("url")).alias("directory"), names_licence_file(F.col("url")).alias("by_name"))
    placed = at.join(own, "page_id", "left")

    votes = placed.where("licence is not null and (in_header or by_name) and directory is not null").groupBy("directory", "licence").count()
    order = Window.partitionBy("directory").orderBy(F.desc("count"), "licence")
    files = votes.withColumn("turn", F.row_number().over(order)).where("turn = 1")
    files = files.select(F.col("directory").alias("above"), F.col("licence").alias("inherited"))

    # Each directory once, with all above it; the longest that has a licence file is the nearest.
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (
        placed.where("directory is not null")
        .select("directory")
        .distinct()
        .select(F.col("directory").alias("at"), F.explode(above).alias("above"))
        .join(files, "above")
        .groupBy("at")
        .agg(F.max_by(F.struct("above", "inherited"), F.length("above")).alias("nearest"))
    )
    found = placed.join(nearest, F.col("directory") == F.col("at"), "left")
    return found.select(
        "page_id",
        "directory",
        F.coalesce("licence", "nearest.inherited").alias("licence"),
        "similarity",
        F.when(F.col("licence").isNotNull(), "page").otherwise(F.col("nearest.above")).alias("licensed_by"),
    )


def licences_job(spark, tables_dir: str) -> DataFrame:
    """Licences of all pages."""
    return licences(read_table(spark, tables_dir, "pages"))
