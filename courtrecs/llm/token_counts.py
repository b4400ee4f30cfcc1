"""Token counts by greedy longest match, in one pass over each word.

The vocabulary is a trie. Where a word leaves it, a failure link leads to the node for
what remains after the longest tokens have been popped, and their number is
stored with the link. So the count grows as the links are followed, and no token is ever built.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtrecs.llm.arrow_text import set_batches
from courtrecs.tables import read_table

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
_CACHED_WORDS = 400_000


class TokenCounter(dict):
    """Number of tokens of a word, remembered for later words.

    A character that is no token by itself counts one token for each of its UTF-8 bytes.
    """

    def __init__(self, vocabulary: Iterable[str]):
        super().__init__()
        tokens = {t for t in vocabulary if t}
        cost = dict.fromkeys(tokens, 1)
        for character in {c for t in tokens for c in t} - tokens:
            cost[character] = len(character.encode())
        self.next: list[dict[str, int]] = [{}]
        ends = [0]
        for token in sorted(cost, key=len):
            node = 0
            for character in token:
                child = self.next[node].get(character)
                if child is None:
                    child = self.next[node][character] = len(self.next)
                    self.next.append({})
                    ends.append(0)
                node = child
            ends[node] = cost[token]
        self.fail, self.popped = [0] * len(ends), [0] * len(ends)
        level = [0]
        while level:
            below = []
            for node in level:
                for character, child in self.next[node].items():
                    below.append(child)
                    if ends[child]:
                        self.popped[child] = ends[child]  # the whole string is a token; back to the root
                        continue
                    rest, count = self.fail[node], self.popped[node]
                    while character not in self.next[rest]:
                        count += self.popped[rest]
                        rest = self.fail[rest]
                    self.fail[child], self.popped[child] = self.next[rest][character], count
            level = below

    def __missing__(self, word: str) -> int:
        node = count = 0
        following, fail, popped = self.next, self.fail, self.popped
        for character in WORD_START + word:
            while (child := following[node].get(character)) is None and node:
                count += popped[node]
                node = fail[node]
            if child is None:
                count += len(character.encode())
            else:
                node = child
        while node:
            count += popped[node]
            node = fail[node]
        self[word] = count
        return count


@lru_cache(maxsize=1)
def load_counter(path: str) -> TokenCounter:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return TokenCounter(
        model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )


def _count(vocabulary: str | None):
    def run(batches):
        counter = load_counter(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
        for batch in batches:
            words, tokens = [], []
            for text in batch.column("text"):
                own = (text.as_py() or "").split()
                words.append(len(own))
                tokens.append(sum(map(counter.__getitem__, own)))
                if len(counter) > _CACHED_WORDS:
                    counter.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    return run


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` for each row of ``docs(doc_id, text)``.

    ``vocabulary`` is the path of a SentencePiece model on every worker, by default the
    one in the folder that TOKENIZER_DIR names. Words are what white space
    separates, each is marked at its start and cut into the longest tokens from
    left to right. Null and empty texts have none. Rows are counted one by one,
    also where a doc_id is null or repeated; other columns are ignored.
    """
    set_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_count(vocabulary), "doc_id long, n_words long, n_tokens long")


def count_tokens_job(spark, tables_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(read_table(spark, tables_dir, "documents"))
