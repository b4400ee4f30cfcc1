"""Collocations of a corpus: frequent phrases whose words attract each other, mined by set-oriented joins.

Occurrences are relations, kept in blocks and sorted by position. Phrases of one length join with themselves where one
begins a word after the other in the same piece of text, which gives the phrases one word longer. These are counted in
groups over all blocks, and only occurrences of frequent ones take part in the next join.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtrecs.llm.arrow_text import EXACT_WORDS, hashes, mix, set_batches, text_slices
from courtrecs.llm.tallies import BLOCK_ROWS, BLOCK_SCHEMA, answered, block_rows, blocks_of, by_cell, cell_count, new_block, pack_state
from courtrecs.session import shared_root
from courtrecs.tables import read_table

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
NO_LANGUAGE = "und"

# Words end at blanks; pieces end at these signs and at line breaks.
_BLANKS, _BREAKS = b" \t", b".,;:!?\n\v\f\r"
_BREAK = np.isin(np.arange(256), [*_BREAKS])
_VALUES = np.where(EXACT_WORDS > 0, EXACT_WORDS, np.uint64(1))
_VALUES[65:91] = _VALUES[97:123]
_VALUES[[*_BLANKS, *_BREAKS]] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Phrases found are rows beside those of the blocks. One without a phrase counts the words of a language in a block.
_FOUND = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("n", pa.int64())])
_ROWS = "lang string, phrase string, words int, n long, " + BLOCK_ROWS


def _found_rows(*columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FOUND)], schema=_FOUND)


def _with_all_columns(*batches: pa.RecordBatch):
    fields = [*_FOUND, *BLOCK_SCHEMA]
    for batch in batches:
        own = set(batch.schema.names)
        columns = [batch.column(f.name) if f.name in own else pa.nulls(len(batch), f.type) for f in fields]
        yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(fields))


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, row and position of each word of a slice; positions are consecutive only within a piece."""
    inside = np.r_[False, _VALUES[data] != 0, False]
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    rows = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[rows] = inside[1:][rows]
    ends[rows] = inside[:-1][rows]
    starts = np.flatnonzero(begins)
    row = np.searchsorted(offsets, starts, side="right") - 1
    piece = np.cumsum(_BREAK[data])[starts] + row
    gaps = np.r_[0, piece[1:] != piece[:-1]][: len(starts)]
    return starts, np.flatnonzero(ends), row, np.arange(len(starts)) + np.cumsum(gaps)


def _spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words of a slice in lower case."""
    bounds = np.c_[starts, ends].ravel().astype(np.int64)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(_LOWER[data])]
    words_and_gaps = pa.Array.from_buffers(pa.large_string(), max(0, len(bounds) - 1), buffers)
    return words_and_gaps.take(pa.array(np.arange(0, len(bounds), 2)))


def _salts(langs: pa.Array) -> np.ndarray:
    """A number for each language, so that equal words of two languages differ."""
    coded = langs.dictionary_encode()
    found = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in coded.dictionary.to_pylist()]
    return np.array(found, np.uint64)[coded.indices.to_numpy()]


def _word_keys(names: pa.Array, langs: pa.Array) -> np.ndarray:
    offsets = np.frombuffer(names.buffers()[1], np.int32)[names.offset : names.offset + len(names) + 1] if len(names) else np.zeros(1, np.int32)
    data = np.frombuffer(names.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return mix(hashes(data, offsets[:-1].astype(np.int64) - offsets[0], _VALUES) + _salts(langs))


class Occurrences:
    """The relation of a block: where each word stands, and where phrases of ``length`` words begin.

    ``word`` numbers the ``names`` and ``langs`` of the words. Only words that lie in such a phrase are kept.
    """

    def __init__(self, length: int, position: np.ndarray, word: np.ndarray, begins: np.ndarray, names: pa.Array, langs: pa.Array):
        inside = begins.copy()
        for k in range(1, length):
            inside[k:] |= begins[:-k]
        used, word = np.unique(word[inside], return_inverse=True)
        self.length, self.position, self.word, self.begins = length, position[inside], word, begins[inside]
        self.names, self.langs = names.take(pa.array(used)), langs.take(pa.array(used))

    def packed(self) -> bytes:
        step = np.diff(self.position, prepend=0).astype(np.uint32)
        return pack_state({"step": step, "word": self.word.astype(np.uint32), "begins": self.begins, "name": self.names, "lang": self.langs})

    @classmethod
    def unpacked(cls, length: int, state: dict[str, pa.Array]) -> Occurrences:
        position, begins = np.cumsum(state["step"].to_numpy().astype(np.int64)), state["begins"].to_numpy(zero_copy_only=False)
        return cls(length, position, state["word"].to_numpy(), begins, state["name"], state["lang"])

    def group(self, cells: int) -> tuple[np.ndarray, ...]:
        """Distinct keys of the phrases in the order of their answers, their cells, counts, an occurrence of each, and the key of each occurrence."""
        at, words = np.flatnonzero(self.begins), _word_keys(self.names, self.langs)
        keys = words[self.word[at]]
        for k in range(1, self.length):
            keys = mix(keys) + words[self.word[at + k]]
        distinct, first, code, counts = np.unique(keys.view(np.int64), return_index=True, return_inverse=True, return_counts=True)
        cell = ((distinct.view(np.uint64) >> np.uint64(32)) * np.uint64(cells) >> np.uint64(32)).astype(np.int64)
        order = by_cell(distinct, cell)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return distinct[order], cell[order], counts[order].astype(np.int64), at[first[order]], place[code]

    def rows(self, block: int, cells: int) -> pa.RecordBatch:
        keys, cell, counts, _, _ = self.group(cells)
        return block_rows(block, keys, counts, cell, self.packed())


def _single_words(cells: int):
    """The relation of all words, and the number of words of each language."""

    def run(batches):
        for k, batch in enumerate(batches):
            coded = pc.fill_null(batch.column("lang"), NO_LANGUAGE).dictionary_encode()
            lang_of, langs = coded.indices.to_numpy(), coded.dictionary
            salt, parts, names, after = _salts(langs), [], [], 0
            for first_row, data, offsets in text_slices(batch.column("text")):
                starts, ends, row, position = split_words(data, offsets)
                if len(starts):
                    lang = lang_of[first_row + row]
                    parts.append((hashes(data, starts, _VALUES) + salt[lang], position + after, lang))
                    names.append(_spelled(data, starts, ends))
                    after += int(position[-1]) + 2
            if parts:
                keys, position, lang = (np.concatenate(x) for x in zip(*parts))
                _, first, word = np.unique(keys, return_index=True, return_inverse=True)
                chosen = pa.chunked_array(names).take(pa.array(first)).combine_chunks().cast(pa.string())
                words = Occurrences(1, position, word, np.ones(len(word), bool), chosen, langs.take(pa.array(lang[first])))
                none = [None] * len(langs)
                total = _found_rows(langs, none, none, np.bincount(lang, minlength=len(langs)))
                yield from _with_all_columns(total, words.rows(new_block(k), cells))

    return run


def _longer(length: int, cells: int, last: bool):
    """Names frequent phrases of ``length`` words, and joins those that follow each other to phrases one word longer."""

    def run(batches):
        for block, state, answers in blocks_of(batches):
            own = Occurrences.unpacked(length, state)
            _, _, _, example, key = own.group(cells)
            named = np.flatnonzero(answers > 1)
            spelled = [own.names.take(pa.array(own.word[example[named] + i])) for i in range(length)]
            lang = own.langs.take(pa.array(own.word[example[named]]))
            found = _found_rows(lang, pc.binary_join_element_wise(*spelled, " "), np.full(len(named), length), answers[named] - 1)
            if last:
                yield from _with_all_columns(found)
                continue
            frequent = own.begins.copy()
            frequent[own.begins] = answers[key] > 0
            joined = np.zeros(len(frequent), bool)
            joined[:-1] = frequent[:-1] & frequent[1:] & (own.position[1:] == own.position[:-1] + 1)
            longer = Occurrences(length + 1, own.position, own.word, joined, own.names, own.langs)
            yield from _with_all_columns(found, longer.rows(block, cells))

    return run


def group_counts(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of equal keys."""
    keys, counts = (np.concatenate(x) for x in zip(*runs))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts[order], first)


def _frequent(least: int):
    def answers(keys: np.ndarray, counts: np.ndarray):
        """0 for a rare key, 1 for a frequent one, and its count plus 1 for the first block that asks for it."""
        frequent, free = counts >= least, np.ones(len(keys), bool)

        def reply(asked: np.ndarray) -> np.ndarray:
            at = np.searchsorted(keys, asked)
            first = frequent[at] & free[at]
            free[at] = False
            return np.where(first, counts[at] + 1, frequent[at])

        return reply

    return answers


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """Phrases of up to ``longest`` words that occur at least ``least`` times in a language.

    Returns ``(lang, phrase, words, n)``, and for each language a row without a phrase for each block that counts all its words.
    Phrases are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    shared_root(spark)
    set_batches(spark)
    cells = cell_count(spark)
    texts = docs.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    rows = texts.mapInArrow(_single_words(cells), _ROWS).checkpoint()
    found = rows
    for length in range(1, longest + 1):
        blocks = rows.where("cell is not null").drop(*_FOUND.names)
        rows = answered(blocks, group_counts, _frequent(least)).mapInArrow(_longer(length, cells, length == longest), _ROWS).checkpoint()
        found = found.union(rows)
    return found.where("lang is not null").select(*_FOUND.names)


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(19,0)")


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language in ``docs(lang, text)`` by how much more often they occur than their parts suggest.

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line breaks; a phrase is 2 to ``longest`` words of a piece that occur
    there ``least`` times or more. With ``n`` words in the language, a phrase that occurs ``a`` times and is cut into parts
    with ``l`` and ``r`` occurrences scores 1000 * a * n / (l * r), rounded down; its weakest cut counts, the first of equal ones. Phrases
    that always occur inside one longer phrase are left out. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and
    ``score``. A null language is ``und``; null and empty texts have no words; repeated rows count each; other columns are ignored.
    """
    found = frequent_phrases(docs, longest, least)
    totals = found.where("phrase is null").groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = found.where("phrase is not null").select("lang", "phrase", "words", F.col("n").alias("a"))
    some = phrases.where("words > 1")

    # A phrase always lies in a longer one if it does in one that is a single word longer.
    shorter = "explode(array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))) AS phrase"
    within = phrases.where("words > 2").selectExpr("lang", shorter, "a AS longer")
    within = within.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = some.join(within, ["lang", "phrase"], "left").where("longer is null or longer < a").drop("longer")

    cuts = free.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.selectExpr("*", "substring_index(phrase, ' ', k) AS first", "substring_index(phrase, ' ', k - words) AS rest")
    left = phrases.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    parts = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(totals, "lang")
    above, below = F.lit(1000).cast("decimal(4,0)") * _exact("a") * _exact("n"), _exact("l") * _exact("r")
    parts = parts.withColumn("above", above.cast("decimal(38,0)")).withColumn("below", below)
    weakest = parts.withColumn("score", F.expr("above div below")).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
