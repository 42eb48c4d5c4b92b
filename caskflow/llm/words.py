"""Words of a text, and per-worker tables that hold one entry for each distinct word.

A word is a run of bytes other than the ASCII separators (space and 0x09-0x0D). Text
repeats its words, so work that depends on the word alone is done once for each distinct
word and looked up afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SEPARATORS = r"[\x20\x09-\x0D]+"
CACHED_BYTES = 48 << 20  # that the words of one table may take, some 300,000 words
ENTRY_BYTES = 150  # of a table's entry besides the word's own


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Number of words; 0 for a null text."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


class WordRows(dict):
    """Row number of each distinct word; a word not seen before gets the next number and
    is queued in ``fresh`` until the caller has made its table entry. Once the table is full,
    the caller starts a new one, so a worker's memory doesn't grow with its texts."""

    def __init__(self, limit: int = CACHED_BYTES):
        super().__init__()
        self.limit, self.size = limit, 0
        self.fresh: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        row = self[word] = len(self)
        self.fresh.append(word)
        self.size += len(word) + ENTRY_BYTES
        return row

    def full(self) -> bool:
        return self.size >= self.limit

    def rows(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


_held: dict = {}


def held_table(key: str, make: Callable[[], object]):
    """This worker's table for ``key``, kept from task to task; a worker keeps only one."""
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def free_held_table() -> None:
    """For tasks that need the memory of a table that an earlier job left in their worker."""
    _held.clear()


class GrowingArray:
    """Rows appended in blocks to one NumPy array that doubles when it is full."""

    def __init__(self, dtype, width: int | None = None):
        self._rows = np.zeros((1024,) if width is None else (1024, width), dtype)
        self.size = 0

    def extend(self, rows: np.ndarray) -> None:
        needed = self.size + len(rows)
        if needed > len(self._rows):
            grown = np.zeros((max(needed, 2 * len(self._rows)), *self._rows.shape[1:]), self._rows.dtype)
            grown[: self.size] = self._rows[: self.size]
            self._rows = grown
        self._rows[self.size : needed] = rows
        self.size = needed

    @property
    def rows(self) -> np.ndarray:
        return self._rows[: self.size]


def short_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that a task holds few texts at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def ragged_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start+1, ... of each (start, length) run, one run after another."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)
