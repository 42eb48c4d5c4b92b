"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A word enters the network as two vectors side by side: the sum of one for the word itself and
one for each of two lengths of its beginning, and the mean of one for each of its character
trigrams. So unseen forms and spellings of a known insult still look like it. The network reads every run of ``WINDOW`` words, one from each word on, over the
whole text; a document scores as its worst window. Training is NumPy on the driver, over a
bounded sample; scoring runs in tasks, in which each distinct word is projected once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.llm.labelled import calibrate, held_out, labelled_sample, sigmoid
from caskflow.llm.words import GrowingArray, WordRows, free_held_table, short_batches, text_or_empty

WINDOW = 8
STRIDE = 1
EXAMPLE_STRIDE = 4  # between the windows that serve as examples in training
BUCKETS = 8192  # hash buckets of character trigrams
WORD_BUCKETS = 65536  # of words and their beginnings
BEGINNINGS = (5, 7)  # bytes
WORD_SIZE, CHAR_SIZE, HIDDEN, ATTENTION = 8, 16, 8, 4
BLOCK = 1024  # windows that are scored together


def word_inputs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of each word and its beginnings, buckets of all character trigrams, and
    trigrams per word.

    A trigram is a byte with its two neighbours in the lower-cased word; a space stands
    beyond either end."""
    lower = [w.lower() for w in words]
    word_buckets = np.array([[zlib.crc32(w), *(zlib.crc32(w[:n], n) for n in BEGINNINGS)] for w in lower]) % WORD_BUCKETS
    line = np.frombuffer(b" " + b" ".join(lower) + b" ", np.uint8).astype(np.uint32)
    code = (line[:-2] << 16 | line[1:-1] << 8 | line[2:]) * np.uint32(2654435761) >> np.uint32(19)
    return word_buckets, code[line[1:-1] != 32].astype(np.int64), np.fromiter(map(len, lower), np.int64, len(lower))


def window_rows(rows: np.ndarray, stride: int = STRIDE) -> np.ndarray:
    """Table rows of the words in each window, as a view; row 0 pads the last one."""
    count = max(1, -(-(len(rows) - WINDOW) // stride) + 1)
    padded = np.zeros((count - 1) * stride + WINDOW, np.int64)
    padded[: len(rows)] = rows
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::stride]


@dataclass
class Network:
    """The weights, by name. The leading axis of ``inputs``, ``bias`` and ``recurrent`` is
    the reading direction; ``3 * HIDDEN`` holds update gate, reset gate and candidate. States
    have their features before the windows, so that every slice is one run of memory."""

    weights: dict[str, np.ndarray]
    scale: float = 1.0
    shift: float = 0.0

    @staticmethod
    def new(rng: np.random.Generator) -> Network:
        size = WORD_SIZE + CHAR_SIZE
        shapes = {
            # Small at first: what was never seen in training should hardly count.
            "word": ((WORD_BUCKETS, WORD_SIZE), 0.02),
            "char": ((BUCKETS, CHAR_SIZE), 0.02),
            "inputs": ((2, size, 3 * HIDDEN), size**-0.5),
            "bias": ((2, 1, 3 * HIDDEN), 0.0),
            "recurrent": ((2, 3 * HIDDEN, HIDDEN), HIDDEN**-0.5),
            "attention": ((ATTENTION, 2 * HIDDEN), (2 * HIDDEN) ** -0.5),
            "focus": ((ATTENTION,), ATTENTION**-0.5),
            "output": ((2 * HIDDEN,), (2 * HIDDEN) ** -0.5),
            "offset": ((1,), 0.0),
        }
        return Network({k: rng.normal(0, spread, s).astype(np.float32) for k, (s, spread) in shapes.items()})

    def vectors(self, words: list[bytes]) -> np.ndarray:
        word, trigrams, counts = word_inputs(words)
        sums = np.add.reduceat(self.weights["char"][trigrams], np.cumsum(counts) - counts, axis=0)
        return np.hstack([self.weights["word"][word].sum(axis=1), sums / counts[:, None].astype(np.float32)])

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """What each word adds to the gates, in both directions: (words, 2 * 3 * HIDDEN)."""
        both = vectors @ self.weights["inputs"] + self.weights["bias"]
        return both.transpose(1, 0, 2).reshape(len(vectors), -1).astype(np.float32)

    def read(self, gates: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """Window scores (logits) from ``gates``: (WINDOW, 2, 3 * HIDDEN, windows), where the
        second direction reads from the last word to the first."""
        w, n = self.weights, gates.shape[3]
        state = np.zeros((2, HIDDEN, n), np.float32)
        found = np.empty((WINDOW, 2, HIDDEN, n), np.float32)
        steps = []
        for t in range(WINDOW):
            past = w["recurrent"] @ state
            both = sigmoid(gates[t, :, : 2 * HIDDEN] + past[:, : 2 * HIDDEN])
            update, reset = both[:, :HIDDEN], both[:, HIDDEN:]
            candidate = np.tanh(gates[t, :, 2 * HIDDEN :] + reset * past[:, 2 * HIDDEN :])
            if trace is not None:
                steps.append((state, past, update, reset, candidate))
            state = candidate + update * (state - candidate)
            found[t, 0], found[WINDOW - 1 - t, 1] = state
        found = found.reshape(WINDOW, 2 * HIDDEN, n)
        seen = np.tanh(w["attention"] @ found)
        focus = w["focus"] @ seen
        share = np.exp(focus - focus.max(axis=0))
        share /= share.sum(axis=0)
        values = w["output"] @ found
        logits = (share * values).sum(axis=0)
        if trace is not None:
            trace |= {"steps": steps, "found": found, "seen": seen, "share": share, "values": values, "pooled": logits}
        return logits + w["offset"]

    def gradients(self, gates: np.ndarray, trace: dict, slope: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the weights behind the gates, and of the gates, where ``slope`` is
        the loss's gradient by window score."""
        w, out = self.weights, {}
        found, seen, share, values = (trace[k] for k in ("found", "seen", "share", "values"))
        by_value = slope * share
        by_focus = by_value * (values - trace["pooled"])
        by_seen = by_focus[:, None] * w["focus"][:, None] * (1 - seen**2)
        out["offset"] = slope.sum(keepdims=True)
        out["output"] = np.einsum("tn,tfn->f", by_value, found)
        out["focus"] = np.einsum("tn,tan->a", by_focus, seen)
        out["attention"] = (by_seen @ found.transpose(0, 2, 1)).sum(axis=0)
        by_found = by_value[:, None] * w["output"][:, None] + w["attention"].T @ by_seen
        by_gates, out["recurrent"] = np.empty_like(gates), np.zeros_like(w["recurrent"])
        later = np.zeros_like(trace["steps"][0][0])
        for t in reversed(range(WINDOW)):
            state, past, update, reset, candidate = trace["steps"][t]
            now = later + np.stack([by_found[t, :HIDDEN], by_found[WINDOW - 1 - t, HIDDEN:]])
            by_candidate = now * (1 - update) * (1 - candidate**2)
            by_update = now * (state - candidate) * update * (1 - update)
            by_reset = by_candidate * past[:, 2 * HIDDEN :] * reset * (1 - reset)
            by_gates[t] = np.concatenate([by_update, by_reset, by_candidate], axis=1)
            by_past = np.concatenate([by_update, by_reset, by_candidate * reset], axis=1)
            out["recurrent"] += by_past @ state.transpose(0, 2, 1)
            later = now * update + w["recurrent"].transpose(0, 2, 1) @ by_past
        return out, by_gates


def gates_of(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Projected inputs of windows of table rows, in reading order of either direction."""
    gates = np.empty((WINDOW, 2, 3 * HIDDEN, len(rows)), np.float32)
    for t in range(WINDOW):
        word = table.take(rows[:, t], axis=0).T
        gates[t, 0], gates[WINDOW - 1 - t, 1] = word[: 3 * HIDDEN], word[3 * HIDDEN :]
    return gates


def sum_by(values: np.ndarray, index: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows of ``values`` that share an index, for indexes 0 to size - 1."""
    sums = np.zeros((size, values.shape[1]), np.float32)
    if len(index):
        order = np.argsort(index, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(index[order]) > 0])
        sums[index[order][first]] = np.add.reduceat(values[order], first, axis=0)
    return sums


@dataclass
class Adam:
    """Descent with momentum, scaled for each weight. An embedding table has one scale for
    all its rows: scaled row by row, a word seen once would move as far as a telling one, and
    the network would learn its texts by heart."""

    rate: float = 0.01
    table_rate: float = 0.002
    moments: dict = field(default_factory=dict)
    steps: int = 0

    def apply(self, weights: dict[str, np.ndarray], gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            mean, square = self.moments.setdefault(k, (np.zeros_like(weights[k]), np.zeros_like(weights[k])))
            mean += 0.1 * (g - mean)
            power = g * g
            if k in ("word", "char"):
                power = power.sum() / max(1, np.count_nonzero(power))
            square += 0.01 * (power - square)
            rate = (self.table_rate if k in ("word", "char") else self.rate) * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
            weights[k] -= (rate * mean / (np.sqrt(square) + 1e-6)).astype(np.float32)


class Trainer:
    """Fits a network to texts that are labelled as a whole, where it isn't known which
    windows earned the label."""

    def __init__(self, texts: list[bytes], labels: np.ndarray, seed: int = 4):
        self.rng = np.random.default_rng(seed)
        self.network, self.adam = Network.new(self.rng), Adam()
        words = WordRows(1 << 40)
        words[b""] = 0  # the padding
        rows = [window_rows(words.rows(t.split()), EXAMPLE_STRIDE) for t in texts]
        self.texts, self.labels = texts, labels
        # A quarter of each class is kept from the network, to calibrate it.
        self.unseen = np.zeros(len(texts), bool)
        for label in (0, 1):
            self.unseen[np.flatnonzero(labels == label)[3::4]] = True
        self.of_text = np.repeat(np.arange(len(texts)), list(map(len, rows)))
        self.windows = np.concatenate(rows)
        self.word, self.trigrams, self.counts = word_inputs(words.fresh or [b"-"])
        self.first = np.cumsum(self.counts) - self.counts

    def table(self) -> np.ndarray:
        """Vectors of all words of the sample, after a zero row for the padding."""
        w = self.network.weights
        sums = np.add.reduceat(w["char"][self.trigrams], self.first, axis=0) / self.counts[:, None]
        vectors = np.hstack([w["word"][self.word].sum(axis=1), sums]).astype(np.float32)
        return np.vstack([np.zeros((1, vectors.shape[1]), np.float32), vectors])

    def step(self, chosen: np.ndarray) -> None:
        """One descent step on the given windows, each labelled as its text."""
        w = self.network.weights
        used, rows = np.unique(self.windows[chosen], return_inverse=True)
        rows = rows.reshape(len(chosen), WINDOW)
        real = used[used > 0] - 1
        counts = self.counts[real]
        positions = np.repeat(self.first[real] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        trigrams = self.trigrams[positions]
        vectors = np.zeros((len(used), WORD_SIZE + CHAR_SIZE), np.float32)
        if len(real):
            sums = np.add.reduceat(w["char"][trigrams], np.cumsum(counts) - counts, axis=0)
            vectors[-len(real) :] = np.hstack([w["word"][self.word[real]].sum(axis=1), sums / counts[:, None]])
        gates, trace = gates_of(self.network.project(vectors), rows), {}
        logits = self.network.read(gates, trace)
        slope = ((sigmoid(logits) - self.labels[self.of_text[chosen]]) / len(chosen)).astype(np.float32)
        found, by_gates = self.network.gradients(gates, trace, slope)
        both = np.concatenate([by_gates[:, 0], by_gates[::-1, 1]], axis=1).transpose(2, 0, 1).reshape(rows.size, -1)
        by_row = sum_by(both, rows.ravel(), len(used)).reshape(len(used), 2, -1).transpose(1, 0, 2)
        found["bias"] = by_row.sum(axis=1, keepdims=True)
        found["inputs"] = vectors.T @ by_row
        by_vector = (by_row @ w["inputs"].transpose(0, 2, 1)).sum(axis=0)[len(used) - len(real) :]
        word = self.word[real]
        found["word"] = sum_by(np.repeat(by_vector[:, :WORD_SIZE], word.shape[1], axis=0), word.ravel(), WORD_BUCKETS)
        found["char"] = sum_by(np.repeat(by_vector[:, WORD_SIZE:] / counts[:, None], counts, axis=0), trigrams, BUCKETS)
        self.adam.apply(w, found)

    def scores(self) -> np.ndarray:
        table = self.network.project(self.table())
        parts = range(0, len(self.windows), BLOCK)
        return np.concatenate([self.network.read(gates_of(table, self.windows[i : i + BLOCK])) for i in parts])

    def epoch(self, chosen: np.ndarray) -> None:
        chosen = self.rng.permutation(chosen[~self.unseen[self.of_text[chosen]]])
        batch = min(256, max(16, len(chosen) // 40))  # a small sample still gets 40 steps
        for i in range(0, len(chosen), batch):
            self.step(chosen[i : i + batch])

    def worst(self, scores: np.ndarray, most: int) -> np.ndarray:
        """The ``most`` highest-scoring windows of each text."""
        order = np.lexsort((-scores, self.of_text))
        text = self.of_text[order]
        rank = np.arange(len(order)) - np.searchsorted(text, text)
        return order[rank < most]

    def fit(self, share: float, any_window: int = 8, epochs: int = 2, rounds: int = 10) -> Network:
        """Learn from random windows first, then from each text's worst windows.

        ``share``: how many of all documents carry label 1; it sets the level of scores."""
        for _ in range(epochs):
            self.epoch(self.worst(self.rng.random(len(self.windows)), any_window))
        for _ in range(rounds):
            worst = self.worst(self.scores(), 3)
            first = np.r_[True, np.diff(self.of_text[worst]) > 0]
            self.epoch(worst[first | (self.labels[self.of_text[worst]] == 0)])
        # Calibrated on the windows that scoring reads.
        unseen = np.flatnonzero(self.unseen)
        top = Scorer(self.network).worst([self.texts[i] for i in unseen])
        worded = np.isfinite(top)
        self.network.scale, self.network.shift = calibrate(top[worded], self.labels[unseen[worded]], share)
        return self.network


class Scorer:
    """Scores whole texts in a task; distinct words are projected once."""

    def __init__(self, network: Network):
        free_held_table()
        self.network = network
        self._start_over()

    def _start_over(self) -> None:
        self.words = WordRows()
        self.words[b""] = 0
        self.table = GrowingArray(np.float32, 6 * HIDDEN)
        self.table.extend(self.network.project(np.zeros((1, WORD_SIZE + CHAR_SIZE), np.float32)))

    def rows(self, text: bytes) -> np.ndarray:
        rows = self.words.rows(text.split())
        if self.words.fresh:
            self.table.extend(self.network.project(self.network.vectors(self.words.fresh)))
            self.words.fresh.clear()
        return rows

    def worst(self, texts: list[bytes]) -> np.ndarray:
        """The network's highest output for a window of each text; -inf without words."""
        top = np.full(len(texts), -np.inf, np.float64)
        held: list[np.ndarray] = []
        owners: list[np.ndarray] = []
        waiting = 0

        def flush() -> None:
            rows, owner = np.concatenate(held), np.concatenate(owners)
            for i in range(0, len(rows), BLOCK):
                np.maximum.at(top, owner[i : i + BLOCK], self.network.read(gates_of(self.table.rows, rows[i : i + BLOCK])))
            held.clear()
            owners.clear()

        for i, text in enumerate(texts):
            if self.words.full():
                # The waiting windows name rows of the old table.
                if held:
                    flush()
                waiting = 0
                self._start_over()
            rows = self.rows(text)
            found = window_rows(rows)[: len(rows)]
            for k in range(0, len(found), 8 * BLOCK):
                held.append(found[k : k + 8 * BLOCK])
                owners.append(np.full(len(held[-1]), i))
                waiting += len(held[-1])
                if waiting >= 8 * BLOCK:
                    flush()
                    waiting = 0
        if held:
            flush()
        return top

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Score from 0 to 1 of each text; 0 for a text without words."""
        top = self.worst(texts)
        return np.where(np.isinf(top), 0.0, sigmoid(self.network.scale * np.maximum(top, -1e6) + self.network.shift))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: tuple[int, int] = (2000, 1000)) -> Network:
    """A network fitted to up to ``most`` clean and toxic labelled documents; the held-out
    fold takes no part. Without labelled documents of both classes every score is low."""
    texts, marks = labelled_sample(docs, labels, "toxic", most)
    share = labels.where(~held_out(F.col("doc_id"))).agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    if len(set(marks.tolist())) < 2:
        network = Network.new(np.random.default_rng(0))
        network.scale, network.shift = 0.0, -6.0
        return network
    return Trainer(texts, marks).fit(share)


def toxicity_scores(spark: SparkSession, docs: DataFrame, network: Network) -> DataFrame:
    """doc_id and toxicity (0 to 1) of every row of ``docs``, over its whole text.

    Null and empty texts score 0. Rows may repeat; other columns are ignored."""
    shared = spark.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            found = scorer.scores(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], ["doc_id", "toxicity"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty(docs["text"]).cast("binary").alias("text"))
    return texts.mapInArrow(score, "doc_id long, toxicity double")


def drop_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more; all columns stay.

    Rows are scored and filtered in one pass, so no text is shuffled."""
    shared = spark.sparkContext.broadcast(fit_toxicity(docs, labels))
    at = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in short_batches(batches):
            texts = [t or b"" for t in batch.column(at).cast(pa.binary()).to_pylist()]
            yield batch.filter(pa.array(scorer.scores(texts) < threshold))

    return docs.mapInArrow(clean, docs.schema)
