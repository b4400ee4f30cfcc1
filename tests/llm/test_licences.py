import pytest

from courtrecs.llm.licences import TEMPLATES, licences, licences_job

SCHEMA = "page_id long, url string, html string"


def test_statements_and_inheritance(spark):
    mit, gpl = TEMPLATES["MIT"], TEMPLATES["GPL-3.0"]
    rows = [
        (1, "https://a.org/docs/licence.html", f"<title>{mit}</title><p>some text"),
        (2, "https://a.org/docs/deep/er/page.html?x=1", "<p>nothing of note"),
        (3, "http://a.org/docs/deep/own.html", f"<h1>Title</h1><p>more<br>{gpl.upper()}</p>"),
        (4, "https://a.org/other.html", "<p>the work is of version 3"),
        (5, "https://a.org/docsextra/x.html", f"<script>{mit}</script>"),
        (6, "https://a.org/docs/empty.html#top", None),
        (7, None, ""),
        (None, "https://a.org/docs/x.html", "text"),
    ] + [(100 + i, f"https://b.org/{i}", f"<title>word{i}</title><p>filler{i}") for i in range(60)]
    rows += [(200, "https://b.org/z/l", f"<b>{gpl}"), (201, "https://b.org/z/m", f"<b>{mit}"), (202, "https://b.org/z/n", f"<b>{mit}")]
    rows += [(203, "https://b.org/z/o", "plain")] * 2
    out = [(r.page_id, r.licence, r.licensed_by) for r in licences(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as place")).collect()]
    assert len(out) == len(rows)
    assert {r for r in out if (r[0] or 0) < 100} == {
        (1, "MIT", "page"),
        (2, "MIT", "a.org/docs"),
        (3, "GPL-3.0", "page"),
        (4, None, None),
        (5, None, None),
        (6, "MIT", "a.org/docs"),
        (7, None, None),
        (None, "MIT", "a.org/docs"),
    }
    assert out.count((203, "MIT", "b.org/z")) == 2 and (100, None, None) in out


def test_no_pages(spark):
    assert licences(spark.createDataFrame([], SCHEMA)).collect() == []


def test_every_page_with_a_statement_is_found(spark, data_root):
    tables = f"{data_root}/sf0.1"
    found = {r.page_id for r in licences_job(spark, tables).where("licensed_by = 'page'").collect()}
    stated = spark.read.parquet(f"{tables}/pages.parquet").where("lower(html) like '%licen%'")
    assert found == {r.page_id for r in stated.select("page_id").collect()}


@pytest.mark.parametrize("others", [20, 2_000, 40_000])
def test_statements_in_other_words_are_found_in_tables_of_any_size(spark, others):
    lines = [
        ("This project is released under the MIT License.", "MIT"),
        ("Copyright 2019 Ada Quill and friends. Licensed under the Apache License, Version 2.0, see below for more.", "Apache-2.0"),
        ("Our handbook is licensed under CC BY 4.0 unless noted", "CC-BY-4.0"),
        ("Licensed under CC BY-SA 4.0 by Ada Quill", None),
        ("Licensed under the GNU General Public License, version 2.", None),
        ("Licensed under the GNU Lesser General Public License, version 3", "LGPL-3.0"),
        ("Released under the Apache License", None),
        ("We compared the MIT campus with others", None),
    ]
    rows = spark.createDataFrame([(i, f"https://a.org/{i}/x", f"<p>Title<p>{line}") for i, (line, _) in enumerate(lines)], SCHEMA)
    filler = spark.range(100, 100 + others).selectExpr("id", "concat('https://b.org/', id)", "concat('<p>this is the work of page', id)")
    found = {r.page_id: r.licence for r in licences(rows.union(filler)).where("page_id < 100").collect()}
    assert found == {i: licence for i, (_, licence) in enumerate(lines)}


def test_tags_within_a_line_do_not_cut_it(spark):
    pages = [
        ("<p>Licensed under the <a href='/l'>Apache License</a>, Version 2.0.</p>", "Apache-2.0"),
        ("<p>Released under the <a href='/l'>Apache License</a></p>", None),
        ("<div>Released <!-- x -->under the <b>M</b>IT <span class=p>License</span></div>", "MIT"),
    ]
    rows = [(i, f"https://a.org/{i}/x", html) for i, (html, _) in enumerate(pages)]
    rows += [(100 + i, f"https://b.org/{i}", "<p>the page of others") for i in range(100)]
    found = {r.page_id: r.licence for r in licences(spark.createDataFrame(rows, SCHEMA)).where("page_id < 100").collect()}
    assert found == {i: licence for i, (_, licence) in enumerate(pages)}


def test_licence_files_by_name_and_by_a_header_of_several_lines(spark):
    text = """Permission is hereby granted, free of charge, to any person obtaining a copy
        of this software and associated documentation files (the "Software"), to deal
        in the Software without restriction"""
    rows = [
        (1, "https://a.org/repo/LICENSE?plain=1", f"<title>Files of repo</title><nav>Home</nav><pre>Copyright 2020 Ada Quill\n\n{text}</pre>"),
        (2, "https://a.org/repo/src/x.html", "<p>nothing of note"),
        (3, "https://a.org/gnu/text.html", "<h1>GNU General Public License</h1><p>Version 3, 29 June 2007</p><p>Everyone may copy"),
        (4, "https://a.org/gnu/y.html", "<p>nothing of note"),
        (5, "https://a.org/blog/licensed.html", f"<p>Title<pre>{text}"),
        (6, "https://a.org/blog/z.html", "<p>nothing of note"),
    ] + [(100 + i, f"https://b.org/{i}", "<p>the page of others") for i in range(100)]
    out = licences(spark.createDataFrame(rows, SCHEMA)).where("page_id < 100").collect()
    assert {r.page_id: (r.licence, r.licensed_by) for r in out} == {
        1: ("MIT", "page"),
        2: ("MIT", "a.org/repo"),
        3: ("GPL-3.0", "page"),
        4: ("GPL-3.0", "a.org/gnu"),
        5: ("MIT", "page"),
        6: (None, None),
    }


def test_a_repeated_word_counts_as_often_as_it_stands_there(spark):
    lines = ["Released under the MIT License.", "Released under the MIT MIT MIT License."]
    rows = [(i, f"https://a.org/{i}/x", f"<p>{line}") for i, line in enumerate(lines)] + [(9, "https://b.org/x", "<p>others")] * 50
    plain, repeated = (r.similarity for r in licences(spark.createDataFrame(rows, SCHEMA)).where("page_id < 9").orderBy("page_id").collect())
    assert plain > 0.999 > repeated + 0.01
