"""Passages repeated across documents: suffix sorting by bucket-pointer refinement.

Every 50-byte string has an anchor, its q-gram of least hash, so equal strings
have equal anchors and meet in one place. Only stretches whose anchor occurs in
several documents are sorted at all. Their suffixes start in buckets of equal
q-grams; a bucket is then refined by sorting on the buckets of the suffixes
further on, and each pass uses the pointers that the last one has updated.
An anchor that very many stretches have would fill one task, so the passages of
these are dealt by hashes of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtrecs.llm.arrow_groups import sorted_runs
from courtrecs.llm.arrow_text import mix, set_batches, text_slices
from courtrecs.session import shared_root
from courtrecs.tables import read_table

PASSAGE = 50
_GRAM = 20
_SPAN = PASSAGE - _GRAM + 1  # q-grams in a passage, and the most passages that one anchor holds together
_SEGMENT = 1 << 20
_VALUES = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)

# Marks beside a number of passages: an anchor sent for others like it, and one known to be shared.
_WITNESS, _KNOWN = 32, 64
# The part of a place that tells which stretches may share passages.
_KEY = (1 << 28) - 1


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of passages and anchor hash of each run of passages with one anchor, within the rows of a slice."""
    if len(data) < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    gram = {1: _VALUES[data]}
    for size in (1, 2, 4, 8):
        gram[2 * size] = gram[size][:-size] * (_FACTOR << np.uint64(size)) + gram[size][size:]
        gram[2 * size] ^= gram[2 * size] >> np.uint64(29)
        gram[2 * size] *= _FACTOR
    hashes = mix(gram[16][: len(data) - _GRAM + 1] * _FACTOR + gram[4][16 : len(data) - 3])
    # The place in the low bits makes the first of equal anchors the least.
    least = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
    for step in (1, 2, 4, 8, _SPAN - 16):
        least = np.minimum(least[:-step], least[step:])
    whole = np.ones(len(least), dtype=bool)
    for end in offsets[1:-1]:
        whole[max(0, end - PASSAGE + 1) : end] = False
    at = np.flatnonzero(whole)
    if not len(at):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    anchor = (least[at] & _LOW).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)])
    return at[first], np.diff(first, append=len(at)), hashes[anchor[first]]


def _segments(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, offset in its text, bytes and row offsets of each slice; long texts are cut with an overlap."""
    for row, data, offsets in text_slices(column, _SEGMENT):
        if len(offsets) > 2:
            yield row, 0, data, offsets
        else:
            for at in range(0, max(1, len(data) - PASSAGE + 1), _SEGMENT):
                part = data[at : at + _SEGMENT + PASSAGE - 1]
                yield row, at, part, np.array([0, len(part)])


def _squeeze(data: bytes) -> bytes:
    """Compressed bytes after their full length, so that a shuffle writes less to disk."""
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", compression_level=6).compress(data, asbytes=True)


def _restore(column: pa.ChunkedArray) -> bytes:
    """The bytes of all rows that ``_squeeze`` has compressed, joined."""
    rows = column.to_pylist()
    return b"".join(pa.decompress(x[8:], int.from_bytes(x[:8], "little"), "zstd", asbytes=True) for x in rows)


def _pack(values: np.ndarray) -> bytes:
    """Numbers with their lowest bytes first and their highest last, of which a compressor leaves little.

    Long ones, mostly ids in order, are sent as differences.
    """
    if values.dtype == np.int64:
        values = np.diff(values, prepend=np.int64(0))
    return _squeeze(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def _by_bucket(bucket: np.ndarray, columns: dict[str, np.ndarray], buckets: int) -> pa.RecordBatch:
    """One row for each bucket, its columns packed as bytes, so that a shuffle moves few rows."""
    order = np.argsort(bucket.astype(np.int32), kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    used = np.flatnonzero(np.diff(cuts))
    packed = {k: v[order] for k, v in columns.items()}
    return pa.RecordBatch.from_pydict(
        {"bucket": pa.array(used, pa.int32())}
        | {k: pa.array([_pack(v[cuts[b] : cuts[b + 1]]) for b in used], pa.binary()) for k, v in packed.items()}
    )


def _unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The numbers of all rows that ``_pack`` has packed, joined."""
    size, parts = np.dtype(dtype).itemsize, []
    for i in range(len(column)):
        planes = np.frombuffer(_restore(column.slice(i, 1)), np.uint8).reshape(size, -1)
        values = np.ascontiguousarray(planes.T).view(dtype).ravel()
        parts.append(np.cumsum(values) if dtype is np.int64 else values)
    return np.concatenate(parts)


def _anchors(buckets: int):
    """Anchors of all texts. One that several documents of the batch have is sent once, as a witness."""

    def run(batches):
        for batch in batches:
            ids, parts = batch.column("id").to_numpy(), []
            for row, base, data, offsets in _segments(batch.column("text")):
                start, passages, key = stretches(data, offsets)
                own = np.searchsorted(offsets, start, side="right") - 1
                parts.append((ids[row + own], start - offsets[own] + base, passages, key))
            if not parts:
                continue
            owner, start, passages, key = (np.concatenate(x) for x in zip(*parts))
            if not len(key):
                continue
            order = np.argsort(key, kind="stable")
            first = np.flatnonzero(np.r_[True, key[order][1:] != key[order][:-1]])
            low, high = np.minimum.reduceat(owner[order], first), np.maximum.reduceat(owner[order], first)
            shared = np.zeros(len(key), dtype=bool)
            shared[order] = np.repeat(low < high, np.diff(first, append=len(key)))
            witness = order[first[low < high]]
            sent = np.r_[np.flatnonzero(~shared), witness]
            state = np.r_[np.zeros(len(sent) - len(witness), int), np.full(len(witness), _WITNESS)]
            found = np.flatnonzero(shared)
            which = np.r_[sent, found]
            yield _by_bucket(
                np.r_[(key[sent] % np.uint64(buckets)).astype(np.int64), mix(owner[found].astype(np.uint64)) % np.uint64(buckets)].astype(np.int64),
                {
                    "key": (key[which] >> np.uint64(32)).astype(np.uint32),
                    "owner": owner[which],
                    "start": start[which].astype(np.uint32),
                    "passages": (passages[which] + np.r_[state, np.full(len(found), _KNOWN)]).astype(np.uint8),
                },
                buckets,
            )

    return run


def _shared_anchors(batches):
    """Places whose anchor is in several documents."""
    for table, cuts in sorted_runs(batches, "bucket"):
        for i, j in zip(cuts[:-1], cuts[1:]):
            part = table.slice(i, j - i)
            key, owner = _unpack(part["key"], np.uint32), _unpack(part["owner"], np.int64)
            start, passages = _unpack(part["start"], np.uint32).astype(np.int64), _unpack(part["passages"], np.uint8)
            state = passages & (_WITNESS | _KNOWN)
            # The place of a stretch and the part of its key that later finds its bucket, in one number.
            place = (start << 33) | ((passages & 31).astype(np.int64) << 28) | (key >> 4)
            known = state == _KNOWN
            out = [(owner[known], place[known])]
            key, owner, place, state = key[~known], owner[~known], place[~known], state[~known]
            if len(key):
                order = np.argsort(key, kind="stable")
                first = np.flatnonzero(np.r_[True, key[order][1:] != key[order][:-1]])
                low, high = np.minimum.reduceat(owner[order], first), np.maximum.reduceat(owner[order], first)
                shared = (low < high) | (np.maximum.reduceat(state[order], first) > 0)
                found = order[np.repeat(shared, np.diff(first, append=len(key)))]
                found = found[state[found] == 0]
                out.append((owner[found], place[found]))
            owner, place = (np.concatenate(x) for x in zip(*out))
            yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(place)], ["id", "place"])


def _single_passages(begin: np.ndarray, passages: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches with the chosen ones cut into their passages: which one each is from, its begin, and its number of passages."""
    parts = np.where(chosen, passages, 1)
    of = np.repeat(np.arange(len(begin)), parts)
    within = np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)
    return of, begin[of] + within, np.where(chosen, 1, passages)[of]


def _cut_out(buckets: int, common: np.ndarray):
    """The stretches found, as bytes. One that a smaller document of the batch holds too is decided: all of it goes.

    Stretches with one of the ``common`` keys are cut into passages, which find each other by a hash of their own.
    """

    def run(batches):
        for batch in batches:
            owners, starts, keys, texts, singles = [], [], [], [], []
            for owner, text, places in zip(batch.column("id").to_pylist(), batch.column("text"), batch.column("places")):
                place = np.unique(places.values.to_numpy())
                data = text.as_buffer().to_pybytes()
                key = place & _KEY
                spread = np.isin(key, common)
                of, begin, passages = _single_passages(place >> 33, (place >> 28) & 31, spread)
                end = begin + passages + PASSAGE - 1
                cut = [data[a:b] for a, b in zip(begin.tolist(), end.tolist())]
                key = key[of]
                single = np.flatnonzero(spread[of])
                key[single] = [crc32(cut[i]) for i in single]
                texts.extend(cut)
                owners.append(np.full(len(begin), owner))
                starts.append(begin)
                keys.append(key)
                singles.append(np.where(spread[of], of, -1))
            if not texts:
                continue
            owner, start, key, single = (np.concatenate(x) for x in (owners, starts, keys, singles))
            text = pa.array(texts, pa.binary())
            size = pc.binary_length(text).to_numpy().astype(np.uint8)
            codes = text.dictionary_encode().indices.to_numpy()
            least = np.full(codes.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(least, codes, owner)
            decided = owner > least[codes]
            # Decided passages of one stretch that follow each other are one span again.
            joins = decided & (single >= 0)
            joins[1:] &= decided[:-1] & (single[1:] == single[:-1]) & (owner[1:] == owner[:-1]) & (start[1:] == start[:-1] + 1)
            joins[0] = False
            first = np.flatnonzero(~joins)
            size = (size[first] + np.diff(first, append=len(size)) - 1).astype(np.uint8)
            owner, start, key, decided = (x[first] for x in (owner, start, key, decided))
            texts = [texts[i] for i in first]
            bucket = np.where(decided, mix(owner.astype(np.uint64)) % np.uint64(buckets), key.astype(np.uint64) % np.uint64(buckets))
            order = np.argsort(bucket.astype(np.int32), kind="stable")
            sent = order[~decided[order]]
            out = _by_bucket(bucket, {"owner": owner, "start": start, "size": np.where(decided, size | 128, size)}, buckets)
            cuts = np.searchsorted(bucket[sent], np.append(out.column("bucket").to_numpy(), buckets))
            joined = [_squeeze(b"".join([texts[k] for k in sent[a:b]])) for a, b in zip(cuts[:-1], cuts[1:])]
            yield out.append_column("text", pa.array(joined, pa.binary()))

    return run


def equal_passages(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for each start, equal if and only if the passages there are; ``data`` runs on after the last one.

    The number is the place at which the passage's bucket begins among all
    suffixes. Suffixes alone in their bucket are in order and left as they are.
    """
    gram = data.astype(np.uint64)
    for size in (1, 2, 4):
        gram = (gram[:-size] << np.uint64(8 * size)) | gram[size:]
    order = np.argsort(gram, kind="stable")
    gram = gram[order]
    first = np.r_[True, gram[1:] != gram[:-1]]
    pointer = np.empty(len(order) + PASSAGE, np.int64)
    pointer[len(order) :] = -1
    begin = np.flatnonzero(first)
    sizes = np.diff(begin, append=len(order))
    pointer[order] = np.repeat(begin, sizes)
    crowded = order[np.repeat(sizes > 1, sizes)]
    for step in (8, 16, PASSAGE - 32):
        if not len(crowded):
            break
        old = pointer[crowded]
        rank = (old << 32) | (pointer[crowded + step] + 1)
        order = np.argsort(rank, kind="stable")
        crowded, old, rank = crowded[order], old[order], rank[order]
        begin = np.flatnonzero(np.r_[True, rank[1:] != rank[:-1]])
        outer = np.flatnonzero(np.r_[True, old[1:] != old[:-1]])
        inside = np.arange(len(old)) - np.repeat(outer, np.diff(outer, append=len(old)))
        sizes = np.diff(begin, append=len(old))
        pointer[crowded] = np.repeat(old[begin] + inside[begin], sizes)
        crowded = crowded[np.repeat(sizes > 1, sizes)]
    return pointer[starts]


def _repeated(batches):
    """Spans of bytes that a smaller document holds too, as offset * 128 + length."""
    for table, cuts in sorted_runs(batches, "bucket"):
        for i, j in zip(cuts[:-1], cuts[1:]):
            part = table.slice(i, j - i)
            owner, start, size = (_unpack(part[c], t) for c, t in (("owner", np.int64), ("start", np.int64), ("size", np.uint8)))
            decided = size >= 128
            out = [(owner[decided], start[decided] * 128 + (size[decided] & 127))]
            owner, start, size = owner[~decided], start[~decided], size[~decided].astype(np.int64)
            if len(owner):
                data = _restore(part["text"])
                offsets = pa.py_buffer(np.r_[0, np.cumsum(size)])
                texts = pa.Array.from_buffers(pa.large_binary(), len(size), [None, offsets, pa.py_buffer(data)])
                texts = texts.dictionary_encode()
                codes, texts = texts.indices.to_numpy(), texts.dictionary
                least = np.full(len(texts), np.iinfo(np.int64).max)
                np.minimum.at(least, codes, owner)
                begin, length = _first_repeats(texts, least)
                whole = owner > least[codes]
                begin, length = np.where(whole, 0, begin[codes]), np.where(whole, size, length[codes])
                some = length > 0
                out.append((owner[some], (start + begin)[some] * 128 + length[some]))
            owner, span = (np.concatenate(x) for x in zip(*out))
            yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(span)], ["id", "span"])


def _first_repeats(texts: pa.Array, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For distinct stretches with their smallest documents: the bytes that other stretches of smaller documents hold.

    The passages of a stretch begin within fewer bytes than a passage has, so what is repeated is one span.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]
    data = np.r_[np.frombuffer(texts.buffers()[2], np.uint8)[: offsets[-1]], np.zeros(8, np.uint8)]
    passages = np.diff(offsets) - PASSAGE + 1
    first = np.r_[0, np.cumsum(passages)]
    within = np.arange(first[-1]) - np.repeat(first[:-1], passages)
    bucket = equal_passages(data, np.repeat(offsets[:-1], passages) + within)
    of = np.repeat(owner, passages)
    least = np.full(int(bucket.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, bucket, of)
    repeated = least[bucket] < of
    begin = np.minimum.reduceat(np.where(repeated, within, PASSAGE), first[:-1])
    end = np.maximum.reduceat(np.where(repeated, within + PASSAGE, 0), first[:-1])
    return begin, np.maximum(0, end - begin)


def common_keys(places: DataFrame, buckets: int) -> np.ndarray:
    """Keys that more stretches have than a bucket's share of all, so that there are fewer than buckets."""
    total = places.agg(F.sum(F.size("places"))).first()[0] or 0
    keys = places.select(F.explode("places").alias("key")).groupBy(F.col("key").bitwiseAND(F.lit(_KEY)).alias("key")).count()
    return np.array([r.key for r in keys.where(F.col("count") * buckets > total).collect()], np.int64)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``(id, spans)`` for the rows of ``texts(id, text)`` with bytes that a smaller id's text holds too."""
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = 4 * parts
    anchors = texts.mapInArrow(_anchors(buckets), "bucket int, key binary, owner binary, start binary, passages binary")
    shared = anchors.repartition(parts, "bucket").sortWithinPartitions("bucket").mapInArrow(_shared_anchors, "id long, place long")
    places = shared.groupBy("id").agg(F.collect_list("place").alias("places")).checkpoint()
    found = texts.join(places, "id", "left").where("places is not null")
    cut = found.mapInArrow(_cut_out(buckets, common_keys(places, buckets)), "bucket int, owner binary, start binary, size binary, text binary")
    spans = cut.repartition(parts, "bucket").sortWithinPartitions("bucket").mapInArrow(_repeated, "id long, span long")
    return spans.groupBy("id").agg(F.collect_list("span").alias("spans"))


def _without(batches):
    """Texts without their spans; columns after the first three are passed on."""
    for batch in batches:
        columns = [[] for _ in range(4)]
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            kept, removed, n, at = [], 0, 0, 0
            if spans.is_valid:
                span = np.sort(spans.values.to_numpy())
                begin, end = span >> 7, np.maximum.accumulate((span >> 7) + (span & 127))
                new = np.flatnonzero(np.r_[True, begin[1:] > end[:-1]])
                begin, end = begin[new], end[np.r_[new[1:] - 1, len(end) - 1]]
                n, removed = len(new), int((end - begin).sum())
                for a, b in zip(begin.tolist(), end.tolist()):
                    kept.append(data[at:a])
                    at = b
            kept.append(data[at:])
            for column, value in zip(columns, (len(data), removed, n, b"".join(kept))):
                column.append(value)
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        others = [c for c in batch.schema.names if c not in ("id", "text", "spans")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *map(pa.array, columns, kinds), *map(batch.column, others)],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", *others],
        )


def remove_repeats(docs: DataFrame, others: str | None = None) -> DataFrame:
    """Cut from each text of ``docs(doc_id, text)`` what documents with smaller ids hold too.

    Texts are UTF-8 bytes, null as an empty text. A byte goes if it lies in a
    string of 50 bytes that also starts in the text of a smaller doc_id, judged on
    the input. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    cut) and ``kept`` (the remaining bytes) for each row, and the column ``others`` if it is named. A row without a doc_id
    is left whole. Rows that repeat a doc_id are read as copies of one text.
    """
    shared_root(docs.sparkSession)
    set_batches(docs.sparkSession)
    # The same columns on both sides of the search, so that both joins read one shuffle of the texts.
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text", *([others] if others else []))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    if others:
        schema += f", {others} {docs.schema[others].dataType.simpleString()}"
    named = texts.where("id is not null")
    joined = named.join(repeated_spans(named), "id", "left")
    nameless = texts.where("id is null").withColumn("spans", F.lit(None).cast("array<long>"))
    return joined.mapInArrow(_without, schema).union(nameless.mapInArrow(_without, schema))


def texts_without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` after the cut of ``remove_repeats``, without texts of which nothing is left.

    A character of which some bytes went goes whole. Other columns stay as they are.
    """

    def decoded(kept: pa.Array) -> pa.Array:
        return pa.array([b.decode("utf-8", "ignore") for b in kept.to_pylist()], pa.string())

    decoded.__annotations__ = {"kept": pa.Array, "return": pa.Array}
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *rest).alias("rest"))
    some = remove_repeats(rows, "rest").where("n_removed = 0 or n_removed < n_bytes")
    texts = some.select("doc_id", F.arrow_udf(decoded, "string")("kept").alias("text"), "rest.*")
    return texts.select(docs.columns)


def remove_repeats_job(spark, tables_dir: str) -> DataFrame:
    """What each document loses to repeated passages, with a digest of what it keeps."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
