"""How two tokenizers cut the same texts, and which of their tokens go together over a corpus.

Tokens that end at the same byte are linked. Counting the links is an external count: each block
of texts keeps its records of pair and document, and sends its pairs as sorted, compressed runs to the
partition of their second token. There a k-way heap merge counts every pair. As all pairs of a second token come
together, its highest count is known when its run ends, and what each pair contributes goes back to the blocks.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtrecs.llm.arrow_text import set_batches
from courtrecs.llm.packing import TOKENIZER_FILE, load_encoder
from courtrecs.llm.tallies import BLOCK_ROWS, answered, block_rows, blocks_of, by_cell, cell_count, new_block, pack_state
from courtrecs.session import shared_root
from courtrecs.tables import read_table

PIECE_FILE = "piece_bpe_32k.model"
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


class Aligner:
    """Tokens of both vocabularies for whole texts, compared by the bytes at which they end."""

    def __init__(self, byte_path: str, piece_path: str):
        self._encoder = load_encoder(byte_path)
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        names = [self._pieces.id_to_piece(i) for i in range(self._pieces.vocab_size())]
        found = [_BYTE_PIECE.fullmatch(n) for n in names]
        self._spelled = [bytes([int(f[1], 16)]) if f else n.replace("▁", " ").encode() for n, f in zip(names, found)]
        self._second_sizes = np.array([len(piece) for piece in self._spelled])
        self._first_sizes = np.zeros(max(self._encoder.sizes) + 1, np.int64)
        self._first_sizes[list(self._encoder.sizes)] = list(self._encoder.sizes.values())
        # The bytes of each id within a group and at the end of its side, ended by zeros: first those of A, then those of B.
        sides = (len(self._first_sizes), ",|"), (len(names), ",;")
        written = np.array([f"{i}{mark}" for count, marks in sides for i in range(count) for mark in marks], "S")
        self._written = written.view(np.uint8).reshape(len(written), -1)

    def align(self, text: str | None) -> tuple | None:
        """``(tokens of A, tokens of B, groups, groups as text, linked pairs)``, or None where a text has no tokens."""
        if not text:
            return None
        second = self._pieces.encode(text)
        if b"".join(map(self._spelled.__getitem__, second)) != b" " + text.encode():
            return None
        first, second = np.frombuffer(self._encoder.whole(" " + text), "<u4").astype(np.int64), np.array(second, np.int64)
        ends, other_ends = np.cumsum(self._first_sizes[first]), np.cumsum(self._second_sizes[second])
        i = np.searchsorted(ends, other_ends)
        j = np.flatnonzero(ends[i] == other_ends)  # last token of B in each group, and of A
        i = i[j]
        written = np.empty(len(first) + len(second), np.int64)
        # A token stands after those of its own side and, of the other side, those of earlier groups; for B, of its own group too.
        codes, other_codes = 2 * first, 2 * (second + len(self._first_sizes))
        codes[i] += 1
        other_codes[j] += 1
        written[np.arange(len(first)) + np.repeat(np.r_[0, j[:-1] + 1], np.diff(i, prepend=-1))] = codes
        written[np.arange(len(second)) + np.repeat(i + 1, np.diff(j, prepend=-1))] = other_codes
        groups = self._written[written]
        return len(first), len(second), len(j), groups[groups > 0][:-1].tobytes(), (second[j] << 32 | first[i]).tobytes()


@lru_cache(maxsize=1)
def load_aligner(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_path, piece_path)


def _encode(folder: str | None, cells: int):
    """Blocks of texts: counts and records of each document, and the pairs that they hold."""

    def run(batches):
        path = folder or os.environ["TOKENIZER_DIR"]
        aligner = load_aligner(os.path.join(path, TOKENIZER_FILE), os.path.join(path, PIECE_FILE))
        for k, batch in enumerate(batches):
            counts, names, pairs = [], [], []
            for text in batch.column("text").to_pylist():
                first, second, groups, spelled, linked = aligner.align(text) or (0, 0, 0, b"", b"")
                counts.append((first, second, groups, len(linked) // 8))
                names.append(hashlib.sha256(spelled).hexdigest() if spelled else "")
                pairs.append(linked)
            counts = np.array(counts, np.int64).reshape(-1, 4)
            keys, code, times = np.unique(np.frombuffer(b"".join(pairs), np.int64), return_inverse=True, return_counts=True)
            cell = (keys >> 32) % cells
            order = by_cell(keys, cell)
            place = np.empty(len(keys), np.int64)
            place[order] = np.arange(len(keys))
            owner = np.repeat(np.arange(len(counts)), counts[:, 3])
            records, repeats = np.unique(owner << 32 | place[code], return_counts=True)
            state = {
                "doc_id": batch.column("doc_id"),
                "groups_sha256": pa.array(names, pa.string()),
                **{name: counts[:, i] for i, name in enumerate(("n_a", "n_b", "n_groups", "n_links"))},
                "documents": np.bincount(records >> 32, minlength=len(counts)),
                "pairs": (records & 0xFFFFFFFF).astype(np.uint32),
                "times": repeats.astype(np.uint32),
            }
            yield block_rows(new_block(k), keys[order], times[order].astype(np.int64), cell[order], pack_state(state))

    return run


def merge_pairs(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up sorted runs of pairs and counts by a k-way heap merge."""
    if len(runs) == 1:
        return runs[0]
    keys, counts, last = [], [], None
    # One number holds a pair and its count, so that the heap compares plain numbers.
    for item in heapq.merge(*([k << 64 | n for k, n in zip(keys.tolist(), counts.tolist())] for keys, counts in runs)):
        key = item >> 64
        if key == last:
            counts[-1] += item & 0xFFFFFFFFFFFFFFFF
        else:
            keys.append(key)
            counts.append(item & 0xFFFFFFFFFFFFFFFF)
            last = key
    return np.array(keys, np.int64), np.array(counts, np.int64)


def _contributions(keys: np.ndarray, counts: np.ndarray):
    """Answers twice a pair's count, and one more where no pair of its second token has a higher one."""
    token = keys >> 32
    first = np.flatnonzero(np.r_[True, token[1:] != token[:-1]])
    best = np.repeat(np.maximum.reduceat(counts, first), np.diff(first, append=len(keys)))
    value = 2 * counts + (counts == best)
    return lambda asked: value[np.searchsorted(keys, asked)]


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _totals(batches):
    for _, state, answers in blocks_of(batches):
        value, times = answers[state["pairs"].to_numpy()], state["times"].to_numpy().astype(np.int64)
        ends = np.cumsum(state["documents"].to_numpy())
        best, total = (np.r_[0, np.cumsum(x * times)] for x in (value & 1, value >> 1))
        starts = np.r_[0, ends[:-1]]
        columns = [state["doc_id"], *(state[c] for c in _COUNTS), *(pa.array(x[ends] - x[starts]) for x in (best, total)), state["groups_sha256"]]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256"])


def align_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Compare the tokens of a byte-level and a word-piece vocabulary on the texts of ``docs(doc_id, text)``.

    ``folder`` holds both vocabulary files on every worker, by default the one that TOKENIZER_DIR names. A text is
    read with a space before it, and names of special tokens in it are plain text. Returns for each row ``doc_id``, the
    numbers of tokens ``n_a`` and ``n_b``, ``n_groups`` (stretches between bytes where tokens of both end),
    ``n_links`` (pairs of tokens that end together), ``n_best`` (links whose pair is as frequent in the corpus as any of its
    second token), ``count_sum`` (the corpus counts of its links) and ``groups_sha256`` (a digest of the ids by group). Null and empty
    texts, and those that the second vocabulary cannot spell, have no tokens: zeros and an empty digest.
    Rows count one by one, also where a doc_id is null or repeated; other columns are ignored.
    """
    spark = docs.sparkSession
    shared_root(spark)
    set_batches(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks = texts.mapInArrow(_encode(folder, cell_count(spark)), BLOCK_ROWS).checkpoint()
    counts = ", ".join(f"{c} long" for c in (*_COUNTS, "n_best", "count_sum"))
    return answered(blocks, merge_pairs, _contributions).mapInArrow(_totals, f"doc_id long, {counts}, groups_sha256 string")


def align_tokens_job(spark, tables_dir: str) -> DataFrame:
    """Compare both vocabularies on all documents."""
    return align_tokens(read_table(spark, tables_dir, "documents"))
