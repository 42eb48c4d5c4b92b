import os
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from caskflow.llm.jobs import pack_into_sequences
from caskflow.llm.packing import best_fit_decreasing, lower_bound, pack_pieces
from caskflow.llm.tokens import WordTokens


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_rebuild_each_document(spark, corpus, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = pack_into_sequences(spark, corpus).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    texts = spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "text").collect()
    assert len(pieces) == len(texts)
    for doc_id, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        cut = [ids[i : i + 2048] for i in range(0, len(ids), 2048)]
        expected = [(k, 2048 * k, len(p), zlib.crc32(struct.pack(f"<{len(p)}I", *p))) for k, p in enumerate(cut)]
        assert sorted(pieces[doc_id]) == expected
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= lower_bound(np.array([r.length for r in rows]), 2048) + 1


def test_words_tokenise_like_whole_texts(tokenizer_path):
    # Invented strings with odd spacing, marks, scripts and control tokens.
    texts = [
        "It's WE'LL can't 've 1234 a1b2 ²³¼ ªº µ", "naïve Ünïcode ﬁ İstanbul ΑΣ ΣΑΣ", "a\xa0b c\x1cd\x85e", "<|endoftext|> x<|startoftext|>y",
        "é ́x 漢字かな 🙂🙂 ​", "", " \n\t ", "--==!!..,,'s't", "ŉ ĳ ǅ ß ſ",
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    with open(tokenizer_path, encoding="utf-8") as file:
        table = WordTokens(file.read(), limit=20)
    for text in texts * 2:
        assert table.encode(text.encode()).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@given(st.lists(st.integers(1, 60), min_size=1, max_size=40))
@settings(max_examples=200, deadline=None)
def test_bound_never_exceeds_a_packing(lengths):
    lengths = np.array(lengths)
    sequence, offset, room = best_fit_decreasing(lengths, 60)
    fill = np.bincount(sequence, weights=lengths)
    assert (fill == 60 - room).all() and fill.max() <= 60
    assert -(-lengths.sum() // 60) <= lower_bound(lengths, 60) <= len(room)


def test_repeated_rows_extra_columns_and_no_rows(spark):
    rows = spark.createDataFrame([(1, 3, "x"), (1, 3, "x"), (None, 5, None)], "doc_id long, length long, offset_note string")
    got = pack_pieces(spark, rows, capacity=8).collect()
    assert sorted((r.length, r.offset_note or "") for r in got) == [(3, "x"), (3, "x"), (5, "")]
    assert len({r.sequence_id for r in got}) == 2
    assert pack_pieces(spark, rows.limit(0), capacity=8).collect() == []
