"""Token ids of whole texts, cut into pieces of a bounded length."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caskflow.llm.words import GrowingArray, WordRows, held_table, ragged_positions, text_or_empty

END_OF_TEXT = 0
HELD_BYTES = 112 << 20  # that the words of a worker's table may take, some 700,000 words
HELD_PARTS = 100_000  # of words, whose ids are kept while new words are merged

# How the vocabulary's own tokenizer splits a lower-cased word before it merges.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters stand for themselves, the others follow from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)]


class WordTokens:
    """Token ids of byte strings, looked up word by word.

    The tokenizer drops white space and never merges across it, so a text's ids are the ids
    of its words. Each distinct word is merged once, by the tokenizer's own model; words
    with letters beyond U+024F, where normalisation can change more than case, pass through
    the whole tokenizer."""

    def __init__(self, tokenizer_json: str, limit: int = HELD_BYTES):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = [regex.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Words that the whole tokenizer must see.
        self.unusual = regex.compile("|".join(["[^\\x00-\u024f]", "\u0130", *special]))
        self.symbols = byte_symbols()
        self.parts: dict[str, bytes] = {}
        self.limit = limit
        self._start_over()

    def _start_over(self) -> None:
        self.words = WordRows(self.limit)
        self.parts.clear()
        self.ids, self.starts, self.lengths = GrowingArray(np.uint32), GrowingArray(np.int64), GrowingArray(np.int64)

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            if len(self.parts) >= HELD_PARTS:
                self.parts.clear()
            symbols = "".join([self.symbols[b] for b in part.encode()])
            ids = self.parts[part] = array("I", [t.id for t in self.tokenizer.model.tokenize(symbols)]).tobytes()
        return ids

    def _word(self, word: bytes) -> bytes:
        """Ids of a word, in the 32-bit form of the table: a list would take several times as much."""
        text = word.decode("utf-8", "replace")
        if self.unusual.search(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if text.isalpha():
            return self._part(text.lower())
        return b"".join(map(self._part, PARTS.findall(text.lower())))

    def encode(self, text: bytes) -> np.ndarray:
        if self.words.full():
            self._start_over()
        rows = self.words.rows(text.split())
        if self.words.fresh:
            found = [self._word(w) for w in self.words.fresh]
            self.words.fresh.clear()
            lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
            self.starts.extend(self.ids.size + np.cumsum(lengths) - lengths)
            self.lengths.extend(lengths)
            self.ids.extend(np.frombuffer(b"".join(found), np.uint32))
        return self.ids.rows[ragged_positions(self.starts.rows[rows], self.lengths.rows[rows])]


def token_pieces(
    spark: SparkSession, docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048
) -> DataFrame:
    """Each document's token ids followed by an end id 0, in pieces of ``capacity`` ids.

    Returns doc_id, piece (from 0), start (ids of the document before the piece), length and
    ids (unsigned 32-bit little-endian). Only documents longer than ``capacity`` have more
    than one piece. A null or empty text has the end id alone. Other columns are ignored.
    ``tokenizer``: a tokenizer's JSON file, by default word_bpe_49k.json in $TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    row = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
    )

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = held_table(shared.value, lambda: WordTokens(shared.value))
        for batch in batches:
            out: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(table.encode(text.as_py()), np.uint32(END_OF_TEXT)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    out.append((doc_id, piece, start, len(part), part.tobytes()))
                held += len(ids)
                if held > 4_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), row)], schema=row)
                    out, held = [], 0
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), row)], schema=row)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty(docs["text"]).cast("binary").alias("text"))
    return texts.mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids binary")
