import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caskflow.llm.jobs import count_tokens
from caskflow.llm.token_counts import END, LongestMatch, token_counts, vocabulary_pieces


def greedy(word, pieces):
    """Longest match from the left by trying every length; None where nothing fits."""
    symbols, at, count = (*word, END), 0, 0
    while at < len(symbols):
        fits = [n for n in range(1, len(symbols) - at + 1) if symbols[at : at + n] in pieces]
        if not fits:
            return 1
        at += max(fits)
        count += 1
    return count


@given(st.sets(st.text("abc", min_size=1, max_size=5), max_size=12), st.lists(st.text("abcd", max_size=12), max_size=20))
@settings(max_examples=200, deadline=None)
def test_counts_what_greedy_matching_finds(vocabulary, words):
    pieces = {(*p.encode(),) for p in vocabulary} | {(*p.encode(), END) for p in list(vocabulary)[::2]} | {(END,)}
    automaton = LongestMatch(sorted(pieces))
    for word in words:
        assert automaton.count(word.encode()) == greedy(word.encode(), pieces)


@pytest.fixture(scope="module")
def pieces():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return set(vocabulary_pieces(file.read()))


def test_every_document(spark, corpus, pieces):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()}
    rows = count_tokens(spark, corpus).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id]
        assert r.n_words == len(re.findall(r"[^\x20\x09-\x0D]+", text))
        if r.doc_id % 20 == 0:  # the slow comparison takes a part of the documents
            parts = re.findall(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+", text.lower())
            assert r.n_tokens == sum(greedy(p.encode(), pieces) for p in parts)


def test_null_empty_and_repeated_rows(spark, documents):
    docs = documents([(1, None), (2, ""), (3, "It's 42!"), (3, "It's 42!")])
    assert sorted(tuple(r) for r in token_counts(spark, docs).collect()) == [(1, 0, 0), (2, 0, 0), (3, 2, 5), (3, 2, 5)]
    assert token_counts(spark, docs.limit(0)).collect() == []
