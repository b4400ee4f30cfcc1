"""Packing tokenized documents into training sequences by harmonic classes.

Lengths are sorted into classes by the reciprocal of the capacity: pieces of class m
fill at most one m-th of a sequence, and m of them are one sequence. A document is cut so
that its pieces nearly fill their class. Each task fills its own sequences.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtrecs.llm.arrow_text import set_batches
from courtrecs.tables import read_table

CAPACITY = 2048
END_OF_TEXT = 1
TOKENIZER_FILE = "byte_bpe_50k.json"

# A piece may leave this share of its place empty rather than be cut once more.
SLACK = 1 / 128
_CACHED_WORDS = 400_000

# How byte-level vocabularies split a text: contractions, words, numbers, signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _Irregular(Exception):
    """A word that cannot be encoded by itself."""


class ByteEncoder(dict):
    """Token ids as little-endian 32-bit bytes, by a byte-level BPE vocabulary file.

    A single space between other characters always begins a new token, so texts are encoded word
    by word, and each word once; texts with other white space beside a space are encoded whole.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        vocabulary = tokenizer["model"]["vocab"]
        # Tokens that the file adds to the vocabulary stand for their text wherever it occurs.
        self._added = {t["content"]: np.array([t["id"]], dtype="<u4").tobytes() for t in tokenizer["added_tokens"]}
        self._at_added = re.compile("|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) or "(?!)")
        # Printable bytes stand for themselves in the file, the others for code points from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - {*plain}))}
        ranks = {bytes(byte_of[c] for c in piece): n for piece, n in vocabulary.items() if all(c in byte_of for c in piece)}
        ranks = {piece: n for piece, n in ranks.items() if piece not in {t.encode() for t in self._added}}
        self.sizes = {n: len(piece) for piece, n in ranks.items()}  # bytes of each token
        self._encode = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Irregular
        ids = self[word] = self.whole(" " + word)
        return ids

    def whole(self, text: str) -> bytes:
        return np.array(self._encode(text), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        parts, at = [], 0
        for found in self._at_added.finditer(text):
            parts += [self._plain(text[at : found.start()]), self._added[found[0]]]
            at = found.end()
        return b"".join([*parts, self._plain(text[at:])])

    def _plain(self, text: str) -> bytes:
        if not text:
            return b""
        if len(self) > _CACHED_WORDS:
            self.clear()
        first, *rest = text.split(" ")
        if not first or first[-1].isspace():
            return self.whole(text)
        try:
            return self.whole(first) + b"".join(map(self.__getitem__, rest))
        except _Irregular:
            return self.whole(text)


@lru_cache(maxsize=1)
def load_encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


@lru_cache(maxsize=None)
def cut_lengths(tokens: int, capacity: int = CAPACITY) -> tuple[tuple[int, int], ...]:
    """Pieces ``(class, length)`` for a text of fewer than ``capacity`` tokens."""
    pieces = []
    while tokens:
        fits = capacity // tokens
        if capacity // fits - tokens > SLACK * tokens:
            fits += 1
            while capacity // fits > tokens:
                fits += 1
        length = min(tokens, capacity // fits)
        pieces.append((fits, length))
        tokens -= length
    return tuple(pieces)


class Packer:
    """Fills the sequences of one task. A piece is ``(doc_id, start, ids, doc_tokens)``."""

    def __init__(self, first_sequence: int, capacity: int = CAPACITY):
        self.capacity, self.next, self.open, self.out = capacity, first_sequence, {}, []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.out.append((doc_id, start, len(ids) // 4, ids, doc_tokens, self.next, offset))
            offset += len(ids) // 4
        self.next += 1

    def add(self, doc_id: int | None, ids: bytes) -> None:
        tokens, start = len(ids) // 4, 0
        while tokens - start >= self.capacity:
            self._close([(doc_id, start, ids[4 * start : 4 * (start + self.capacity)], tokens)])
            start += self.capacity
        for fits, length in cut_lengths(tokens - start, self.capacity):
            pieces = self.open.setdefault(fits, [])
            pieces.append((doc_id, start, ids[4 * start : 4 * (start + length)], tokens))
            start += length
            if len(pieces) == fits:
                self._close(self.open.pop(fits))

    def finish(self) -> None:
        """Join the pieces of unfilled sequences; the last ones get lengths that are powers of two and need no padding."""
        pieces = [p for _, waiting in sorted(self.open.items()) for p in waiting]
        left, self.open = sum(len(p[2]) // 4 for p in pieces), {}
        pieces.reverse()
        while left:
            room = min(self.capacity, 1 << (left.bit_length() - 1)) if left < self.capacity else self.capacity
            left -= room
            chosen = []
            while room:
                doc_id, start, ids, tokens = pieces.pop()
                if len(ids) > 4 * room:
                    pieces.append((doc_id, start + room, ids[4 * room :], tokens))
                    ids = ids[: 4 * room]
                chosen.append((doc_id, start, ids, tokens))
                room -= len(ids) // 4
            self._close(chosen)

    def rows(self) -> Iterator[pa.RecordBatch]:
        if self.out:
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*self.out), kinds)], names)
            self.out = []


def _pack(tokenizer: str | None):
    def run(batches):
        encoder = load_encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        packer, end = Packer(TaskContext.get().partitionId() << 40), np.array([END_OF_TEXT], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    packer.add(doc_id, (encoder.encode(text) if text else b"") + end)
                yield from packer.rows()
        packer.finish()
        yield from packer.rows()

    return run


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack the texts of ``docs(doc_id, text)`` into sequences of at most 2048 tokens.

    ``tokenizer`` is the path of a byte-level BPE vocabulary on every worker, by
    default the one in the folder that TOKENIZER_DIR names. Each text is followed
    by the token 1; null and empty texts are that token alone. Returns a row per
    piece: ``doc_id``, ``start`` (tokens of its text before it), ``length``,
    ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``
    in that sequence. Every row is packed by itself, also where a doc_id is null or repeated.
    """
    set_batches(docs.sparkSession)
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_pack(tokenizer), schema)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def pack_documents_job(spark, tables_dir: str) -> DataFrame:
    """Pack all documents; a row for each piece with a checksum of its tokens."""
    return with_checksums(pack_documents(read_table(spark, tables_dir, "documents")))
