import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from courtrecs.llm.packing import CAPACITY, TOKENIZER_FILE, cut_lengths, load_encoder, pack_documents
from courtrecs.tables import read_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


ODD_TEXTS = [
    "", " ", "a", " a", "a ", "a  b", "a   b\n c", "it's  we'll\tdo 12 345", "x\n\ny \n z", " a   b", "é ñ 漢字 🙂 end",
    "tab\t tab", "...  ---", "a" * 3000, "word " * 5000,
    "<|endoftext|>", "one <|endoftext|> two", " <|endoftext|><|endoftext|>\n x", "<|endoftext", "end<|endoftext|>",
]


@pytest.mark.parametrize("text", ODD_TEXTS, ids=range(len(ODD_TEXTS)))
def test_ids_equal_the_tokenizer(tokenizer, text):
    ids = np.frombuffer(load_encoder(PATH).encode(text), "<u4").tolist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def check(docs, rows, tokenizer, padding):
    pieces = pack_documents(docs).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert 4 * p.length == len(p.ids) > 0
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in rows:
        own = sorted(by_doc[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in own] == np.r_[0, np.cumsum([p.length for p in own])[:-1]].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    padded = total = 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        lengths = [p.length for p in own]
        assert [p.offset for p in own] == np.r_[0, np.cumsum(lengths)[:-1]].tolist()
        n = sum(lengths)
        assert n <= CAPACITY
        total += n
        padded += 0 if n & (n - 1) == 0 else CAPACITY - n
    assert padded <= padding * total


def test_documents_are_packed_whole(spark, sf001, tokenizer):
    docs = read_table(spark, sf001, "documents")
    check(docs, [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], tokenizer, 0.01)


def test_odd_texts_are_packed_whole(spark, tokenizer):
    rows = [*enumerate([*ODD_TEXTS, None])]
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, length int")
    check(docs, rows, tokenizer, 0.01)
    assert pack_documents(docs.limit(0)).collect() == []


def test_pieces_fit_their_class():
    for tokens in range(1, CAPACITY):
        pieces = cut_lengths(tokens)
        assert sum(n for _, n in pieces) == tokens
        assert all(fits * n <= CAPACITY and fits * n > 0.96 * CAPACITY for fits, n in pieces)
