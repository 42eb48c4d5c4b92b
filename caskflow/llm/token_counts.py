"""Word-piece counts by longest match in linear time.

The vocabulary is a trie whose nodes carry a failure link and the number of pieces that
following the link settles. A word is read once, byte by byte; pieces are counted as links
are followed and never built.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.llm.tokens import PARTS, byte_symbols
from caskflow.llm.words import GrowingArray, WordRows, text_or_empty

WORD_END = "</w>"
END = 256  # the symbol that closes a word, after the 256 bytes


def vocabulary_pieces(tokenizer_json: str) -> list[tuple[int, ...]]:
    """The pieces of a byte-level vocabulary as symbols: bytes, and END where a piece closes
    a word."""
    byte_of = {symbol: b for b, symbol in enumerate(byte_symbols())}
    pieces = []
    for piece in json.loads(tokenizer_json)["model"]["vocab"]:
        closes = piece.endswith(WORD_END) and piece != WORD_END
        body = piece.removesuffix(WORD_END) if closes else piece
        if all(c in byte_of for c in body):
            pieces.append((*(byte_of[c] for c in body), *([END] if closes else [])))
    return pieces


class LongestMatch:
    """Counts the pieces of greedy longest-match tokenisation, from the left."""

    def __init__(self, pieces: list[tuple[int, ...]]):
        self.next: list[dict[int, int]] = [{}]
        ends = [False]
        for piece in pieces:
            node = 0
            for symbol in piece:
                child = self.next[node].get(symbol)
                if child is None:
                    child = self.next[node][symbol] = len(self.next)
                    self.next.append({})
                    ends.append(False)
                node = child
            ends[node] = True
        self.fail: list[int | None] = [None] * len(self.next)
        self.settled = [0] * len(self.next)
        level = [0]
        while level:
            for node in level:
                for symbol, child in self.next[node].items():
                    if ends[child]:
                        self.fail[child], self.settled[child] = 0, 1
                        continue
                    at, settled = self.fail[node], self.settled[node]
                    while at is not None and symbol not in self.next[at]:
                        settled += self.settled[at]
                        at = self.fail[at]
                    if at is not None:
                        self.fail[child], self.settled[child] = self.next[at][symbol], settled
            level = [child for node in level for child in self.next[node].values()]

    def count(self, word: bytes) -> int:
        """Pieces of one word; a word that the vocabulary can't spell is one unknown piece."""
        node, pieces = 0, 0
        for symbol in (*word, END):
            while symbol not in self.next[node]:
                if self.fail[node] is None:
                    return 1
                pieces += self.settled[node]
                node = self.fail[node]
            node = self.next[node][symbol]
        while node:
            if self.fail[node] is None:
                return 1
            pieces += self.settled[node]
            node = self.fail[node]
        return pieces


def token_counts(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id, n_words and n_tokens of every row of ``docs``, over its whole text.

    Texts are normalised to composed lower case and split into words as the vocabulary's
    tokenizer splits them. Null and empty texts count 0. Rows may repeat; other columns are
    ignored. ``tokenizer``: a tokenizer's JSON file with a byte-level vocabulary, by default
    word_bpe_49k.json in $TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(vocabulary_pieces(file.read()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LongestMatch(shared.value)
        words, pieces = WordRows(), GrowingArray(np.int64)

        def tokens(word: bytes) -> int:
            text = unicodedata.normalize("NFC", word.decode("utf-8", "replace")).lower()
            return sum(automaton.count(part.encode()) for part in PARTS.findall(text))

        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch.column(1):
                if words.full():
                    words, pieces = WordRows(), GrowingArray(np.int64)
                rows = words.rows(text.as_py().split())
                if words.fresh:
                    pieces.extend(np.fromiter(map(tokens, words.fresh), np.int64, len(words.fresh)))
                    words.fresh.clear()
                n_words.append(len(rows))
                n_tokens.append(int(pieces.rows[rows].sum()))
            columns = [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty(docs["text"]).cast("binary").alias("text"))
    return texts.mapInArrow(count, "doc_id long, n_words long, n_tokens long")
