import os

from hypothesis import given, settings
from hypothesis import strategies as st

from courtrecs.llm.token_counts import VOCABULARY_FILE, WORD_START, TokenCounter, count_tokens, load_counter
from courtrecs.tables import read_table


def longest_match(word, tokens):
    word, n = WORD_START + word, 0
    while word:
        size = next((k for k in range(len(word), 0, -1) if word[:k] in tokens), 0)
        n += 1 if size else len(word[0].encode())
        word = word[size or 1 :]
    return n


@settings(max_examples=300, deadline=None)
@given(st.sets(st.text("abc" + WORD_START, min_size=1, max_size=5), max_size=12), st.lists(st.text("abcdé", max_size=12), max_size=8))
def test_counts_equal_longest_match(tokens, words):
    counter = TokenCounter(tokens)
    assert [counter[w] for w in words] == [longest_match(w, tokens) for w in words]


def test_documents_equal_longest_match(spark, sf0001):
    counter = load_counter(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    tokens = {model.id_to_piece(i) for i in range(3, len(model)) if not model.is_byte(i)}
    docs = read_table(spark, sf0001, "documents")
    texts = {r.doc_id: r.text.split() for r in docs.collect()}
    out = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(docs).collect()}
    assert out == {i: (len(w), sum(longest_match(x, tokens) for x in w)) for i, w in texts.items()}
    assert counter["the"] == 1


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "the"), (1, None), (1, ""), (2, "the " * 50_000)], "doc_id long, text string")
    out = sorted((r.doc_id or 0, r.n_words, r.n_tokens) for r in count_tokens(docs.selectExpr("*", "1 as n_words")).collect())
    assert out == [(0, 1, 1), (1, 0, 0), (1, 0, 0), (2, 50_000, 50_000)]
