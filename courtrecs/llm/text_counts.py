"""Counts of a text and of its lines, for a whole slice of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtrecs.llm.arrow_text import EXACT_WORDS, LINES, hashes, mix, text_slices, words

SYMBOLS = b"#*$%&|<>"
_BYTE = np.arange(256)
_CHARACTER = (_BYTE & 0xC0) != 0x80  # the first byte of each code point

# Two classes of bytes are counted in one pass, 32 bits each.
_PAIRS = [
    (("word_chars", _CHARACTER & (EXACT_WORDS > 0)), ("n_symbols", np.isin(_BYTE, [*SYMBOLS]))),
    (("n_upper", (_BYTE > 64) & (_BYTE < 91)), ("n_digits", (_BYTE > 47) & (_BYTE < 58))),
]
_TABLES = [(a[1].astype(np.int64) << 32) | b[1] for a, b in _PAIRS]
TEXT_COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_upper", "n_digits", "n_lines", "n_dup_lines", "n_distinct_words", "n_repeat_words",
]


def count_bytes(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Characters of each class between neighbouring offsets."""
    out = {}
    for (first, second), table in zip(_PAIRS, _TABLES):
        sums = np.zeros(len(data) + 1, np.int64)
        np.cumsum(table[data], out=sums[1:])
        part = np.diff(sums[offsets])
        out |= {first[0]: part >> 32, second[0]: part & 0xFFFFFFFF}
    return out


def _equal_before(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurred earlier, and whether it occurs more than once."""
    order = np.argsort(keys, kind="stable")
    new = np.r_[True, keys[order][1:] != keys[order][:-1]][: len(keys)]
    first = np.flatnonzero(new)
    before, often = np.empty(len(keys), bool), np.empty(len(keys), bool)
    before[order] = ~new
    sizes = np.diff(first, append=len(keys))
    often[order] = np.repeat(sizes > 1, sizes)
    return before, often


class Counted:
    """Counts for the rows of a slice, and for their lines."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        rows = len(offsets) - 1
        starts, first_word = words(data, offsets)
        word_row = np.repeat(np.arange(rows), np.diff(first_word))
        own = mix(np.arange(rows, dtype=np.uint64) + np.uint64(1))
        names = hashes(data, starts, EXACT_WORDS)

        breaks = np.flatnonzero(data == 10) + 1
        begins = offsets[:-1][offsets[:-1] < offsets[1:]]  # an empty text has no line
        self.line_start = np.unique(np.r_[begins, breaks[breaks < len(data)]])
        self.line_row = np.searchsorted(offsets, self.line_start, side="right") - 1
        bounds = np.r_[self.line_start, len(data)]
        line_word = np.searchsorted(starts, bounds)
        self.line_words = np.diff(line_word)
        before, _ = _equal_before(hashes(data, self.line_start, LINES) + own[self.line_row])
        self.line_repeated = before & (self.line_words > 0)

        repeated = np.zeros(len(names), bool)
        if len(names) > 2:
            windows = np.flatnonzero(word_row[2:] == word_row[:-2])
            keys = mix(mix(names[windows]) + names[windows + 1]) + names[windows + 2] + own[word_row[windows]]
            often = windows[_equal_before(keys)[1]]
            for k in range(3):
                repeated[often + k] = True
        again, _ = _equal_before(names + own[word_row])
        sums = np.r_[0, np.cumsum(repeated)]
        self.line_repeats = np.diff(sums[line_word])
        self.line_bytes = count_bytes(data, bounds)

        def total(rows_of: np.ndarray, flags: np.ndarray) -> np.ndarray:
            return np.bincount(rows_of[flags], minlength=rows)

        self.texts = count_bytes(data, offsets) | {
            "n_words": np.diff(first_word),
            "n_lines": np.bincount(self.line_row, minlength=rows),
            "n_dup_lines": total(self.line_row, self.line_repeated),
            "n_distinct_words": total(word_row, ~again),
            "n_repeat_words": np.diff(sums[first_word]),
        }


def count_texts(rows: DataFrame, key: str) -> DataFrame:
    """``key`` and the counts of ``text`` for each row; null counts as an empty text."""

    def run(batches):
        for batch in batches:
            parts = [Counted(data, offsets).texts for _, data, offsets in text_slices(batch.column("text"))]
            counts = [pa.array(np.concatenate([p[c] for p in parts]).astype(np.int64)) for c in TEXT_COUNTS] if parts else []
            if counts:
                yield pa.RecordBatch.from_arrays([batch.column(0), *counts], [key, *TEXT_COUNTS])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, "text").mapInArrow(run, f"{key} {kind}, " + ", ".join(f"{c} long" for c in TEXT_COUNTS))
