import hashlib
import random

import numpy as np
import pyarrow as pa

from courtrecs.llm import repeats
from courtrecs.llm.repeats import PASSAGE, common_keys, equal_passages, remove_repeats, remove_repeats_job
from courtrecs.tables import read_table


def brute_force(rows):
    """Look every 50-byte string up in the texts of all smaller ids."""
    seen, out = {}, {}
    for i, text in sorted((i, (t or "").encode()) for i, t in rows):
        gone = bytearray(len(text))
        for p in range(len(text) - PASSAGE + 1):
            s = text[p : p + PASSAGE]
            if seen.setdefault(s, i) < i:
                gone[p : p + PASSAGE] = b"\1" * PASSAGE
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out[i] = (len(text), sum(gone), runs, kept)
    return out


def got(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in df.collect()}


def made_up_rows():
    """Invented texts with a passage in all of them, shared pieces around 50 bytes, copies, and runs of one byte."""
    rnd = random.Random(4)
    letters = "abcdefghijklmnop é\n"
    some = lambda n: "".join(rnd.choices(letters, k=n))
    passage, pieces = some(300), [some(n) for n in (40, 48, 49, 50, 51, 52, 60, 90, 120)]
    rows = []
    for _ in range(120):
        parts = [some(rnd.randrange(200)), passage[rnd.randrange(100) :], some(5), *rnd.choices(pieces, k=3), some(3)]
        rnd.shuffle(parts)
        rows.append("".join(parts))
    rows += [rows[3]] * 30 + ["a" * 49, "a" * 50, "a" * 200, "a" * 51, "ab" * 60, "", None, some(30_000) + passage]
    rnd.shuffle(rows)
    return [(2 * i, t) for i, t in enumerate(rows)]


def test_made_up_texts_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, id string").repartition(5)
    assert got(remove_repeats(docs)) == brute_force(rows)


def test_documents_equal_brute_force(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    out = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats_job(spark, sf0001).collect()}
    assert out == {i: (*x[:3], hashlib.sha256(x[3]).hexdigest()) for i, x in brute_force(rows).items()}


def test_long_texts_are_cut_without_a_gap(spark):
    rnd = np.random.default_rng(2)
    long = "".join(map(chr, rnd.integers(97, 123, 2_500_000)))
    out = got(remove_repeats(spark.createDataFrame([(1, long), (2, long[5:]), (3, "x" + long[-70:])], "doc_id long, text string")))
    assert out[1][1:3] == (0, 0) and out[2][1:] == (len(long) - 5, 1, b"") and out[3][1:] == (70, 1, b"x")


def test_a_passage_of_all_texts_is_spread(spark):
    rnd = random.Random(8)
    passage = "".join(rnd.choices("klmnopqrst", k=120))
    other = lambda n: "".join(rnd.choices("abcdefghij ", k=n))
    rows = [(i, other(70) + passage + other(70)) for i in range(600)] + [(1000 + i, "shared words of two texts only, and no others at all: " + other(9)) for i in range(2)]
    texts = spark.createDataFrame(rows, "id long, text string").repartition(7)
    places = spark.createDataFrame([(i, [5, 7 + i]) for i in range(40)], "id long, places array<long>")
    assert common_keys(places, 20).tolist() == [5]
    assert got(remove_repeats(texts.withColumnRenamed("id", "doc_id"))) == brute_force(rows)


def test_rows_without_an_id_stay_whole_and_copies_are_equal(spark):
    text = "".join(map(str, range(100)))
    docs = spark.createDataFrame([(None, text), (1, text), (2, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(docs).collect()) == [(0, 0), (1, 0), (2, 190), (2, 190)]
    assert remove_repeats(docs.limit(0)).collect() == []


def test_equal_passages():
    data = np.frombuffer(b"abcabcabc" * 20 + b"z" * 70 + bytes(8), np.uint8)
    starts = np.arange(len(data) - PASSAGE - 8)
    found = equal_passages(data, starts)
    names = [data[s : s + PASSAGE].tobytes() for s in starts]
    assert len(set(found)) == len(set(names)) == len(set(zip(found, names)))


def test_places_of_stretches_are_sent_small():
    pick = np.random.default_rng(4)
    owner, start = np.repeat(np.arange(2000) + (1 << 40), 4), pick.integers(0, 2000, 8000).astype(np.uint32)
    bucket = pick.integers(0, 4, 8000)
    sent = repeats._by_bucket(bucket, {"owner": owner, "start": start}, 4)
    table = pa.Table.from_batches([sent, sent])
    order = np.argsort(bucket, kind="stable")
    assert (repeats._unpack(table["owner"], np.int64) == np.tile(owner[order], 2)).all()
    assert (repeats._unpack(table["start"], np.uint32) == np.tile(start[order], 2)).all()
    assert sum(map(len, sent["owner"].to_pylist() + sent["start"].to_pylist())) < 2.3 * 8000
