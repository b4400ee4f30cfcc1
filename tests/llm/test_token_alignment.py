"""Alignment of two tokenizers against a direct comparison of their tokens' bytes."""

import hashlib
import os
from collections import Counter
from itertools import accumulate

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from courtrecs.llm.packing import TOKENIZER_FILE
from courtrecs.llm.token_alignment import PIECE_FILE, Aligner, align_tokens, merge_pairs
from courtrecs.tables import read_table

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [
    None, "", " ", "a", "two  spaces", " leading and trailing ", "line\n\nbreaks \n here", "<s> <|endoftext|> </s>", "mark ▁ of a space",
    "é ñ 漢字漢字 🙂", "x\x00y", "tab\t tab", "a" * 5000, "the same the same the same", "word " * 3000, "it's 12,5 %",
]


def expected(rows):
    """The same result from the libraries' own encodings of whole texts."""
    bytewise = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    bytewise.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - {*plain}))}

    def spell(piece):
        return bytes([int(piece[3:5], 16)]) if piece.startswith("<0x") and len(piece) == 6 else piece.replace("▁", " ").encode()

    found = {}
    for doc_id, text in rows:
        a = bytewise.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        a_bytes = [bytes(byte_of[c] for c in bytewise.id_to_token(i)) for i in a]
        b_bytes = [spell(pieces.id_to_piece(i)) for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            found[doc_id] = (0, 0, [], "")
            continue
        a_end, b_end = (dict(zip(accumulate(map(len, x)), range(len(x)))) for x in (a_bytes, b_bytes))
        cuts = sorted(a_end.keys() & b_end.keys())
        groups, i, j = [], 0, 0
        for c in cuts:
            groups.append(",".join(map(str, a[i : a_end[c] + 1])) + "|" + ",".join(map(str, b[j : b_end[c] + 1])))
            i, j = a_end[c] + 1, b_end[c] + 1
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        found[doc_id] = (len(a), len(b), [(a[a_end[c]], b[b_end[c]]) for c in cuts], digest)
    count = Counter(pair for _, _, links, _ in found.values() for pair in links)
    top = {}
    for (_, b), n in count.items():
        top[b] = max(top.get(b, 0), n)
    return {
        (i, n_a, n_b, len(links), len(links), sum(count[p] == top[p[1]] for p in links), sum(count[p] for p in links), digest)
        for i, (n_a, n_b, links, digest) in found.items()
    }


def test_documents_and_odd_texts(spark, sf001):
    rows = [(r.doc_id, r.text) for r in read_table(spark, sf001, "documents").select("doc_id", "text").collect()]
    rows += [(-1 - i, t) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_a string").repartition(5)
    assert {tuple(r) for r in align_tokens(docs).collect()} == expected(rows)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one"), (None, None)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in align_tokens(docs).collect())
    assert found == [(0, 0, 0), (0, 1, 3), (1, 2, 5), (1, 2, 5)]
    assert align_tokens(docs.limit(0)).collect() == []


def test_merge_adds_up_equal_pairs():
    random = np.random.default_rng(2)
    runs, total = [], Counter()
    for _ in range(9):
        keys = np.unique(random.integers(0, 1 << 46, 40) % 97 << 32)
        counts = random.integers(1, 1 << 40, len(keys))
        runs.append((keys, counts))
        total.update(dict(zip(keys.tolist(), counts.tolist())))
    keys, counts = merge_pairs(runs)
    assert list(zip(keys.tolist(), counts.tolist())) == sorted(total.items())


def test_a_text_of_ever_new_words_is_encoded_at_once():
    aligner = Aligner(os.path.join(FOLDER, TOKENIZER_FILE), os.path.join(FOLDER, PIECE_FILE))
    pieces, calls = aligner._pieces, []

    class Counted:
        def encode(self, text):
            calls.append(text)
            return pieces.encode(text)

    aligner._pieces = Counted()
    text = " ".join(f"word{i}" for i in range(500))
    assert aligner.align(text)[0] > 500
    assert calls == [text]
