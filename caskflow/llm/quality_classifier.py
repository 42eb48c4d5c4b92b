"""A quality classifier in the manner of naive Bayes support vectors.

Features are indicators of byte n-grams, and of n-grams of repetition (how far back each word
was last said). Each indicator is scaled by its class log-count ratio, and a linear
hinge-loss model is fitted to the scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.llm.labelled import calibrate, held_out, labelled_sample, sigmoid
from caskflow.llm.words import text_or_empty

BITS = 18
SLICE = 1 << 20  # bytes of a long text that are looked at together


def _buckets(code: np.ndarray) -> np.ndarray:
    return code * np.uint32(2654435761) >> np.uint32(32 - BITS)


def indicators(text: bytes) -> np.ndarray:
    """Sorted hash buckets of the n-grams that occur in a text, of any length."""
    found = np.zeros(1 << BITS, bool)
    for start in range(0, len(text), SLICE):
        line = np.frombuffer(text, np.uint8, min(SLICE + 2, len(text) - start), start).astype(np.uint32)
        found[_buckets(line + np.uint32(1 << 25))] = True
        found[_buckets((line[:-1] << 8 | line[1:]) + np.uint32(1 << 26))] = True
        found[_buckets(line[:-2] << 16 | line[1:-1] << 8 | line[2:])] = True
    said: dict[bytes, int] = {}
    distance = []
    for i, word in enumerate(text.split()):
        distance.append(i - said.get(word, i))
        said[word] = i
    back = np.minimum(np.array(distance, np.int64), 63).astype(np.uint32)
    found[_buckets((back[:-2] << 12 | back[1:-1] << 6 | back[2:]) + np.uint32(1 << 27))] = True
    return np.flatnonzero(found)


def log_count_ratios(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Log of how much likelier each indicator is in texts of label 1 than of label 0."""
    logs = []
    for label in (1, 0):
        chosen = [t for t, y in zip(texts, labels, strict=True) if y == label]
        counts = 1.0 + np.bincount(np.concatenate(chosen), minlength=1 << BITS)
        logs.append(np.log(counts / counts.sum()))
    return logs[0] - logs[1]


def dual_coordinate_descent(
    texts: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, cost: float, passes: int, seed: int = 3
) -> tuple[np.ndarray, float]:
    """Weights and offset of the linear hinge-loss model over scaled indicators.

    Each text is scaled to unit length. One dual variable per text is moved to its optimum
    within [0, ``cost``] at a time; classes weigh the same in total."""
    sign = np.where(labels == 1, 1.0, -1.0)
    most = cost * np.where(labels == 1, 0.5 / np.mean(labels == 1), 0.5 / np.mean(labels == 0))
    values = [scale[t] / max(1e-9, np.linalg.norm(scale[t])) for t in texts]
    weights, offset, dual = np.zeros(len(scale)), 0.0, np.zeros(len(texts))
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        moved = 0.0
        for i in rng.permutation(len(texts)):
            margin = sign[i] * (weights[texts[i]] @ values[i] + offset) - 1
            new = min(max(dual[i] - margin / 2, 0.0), most[i])  # 2: the text's length and the offset's 1
            if new != dual[i]:
                weights[texts[i]] += (new - dual[i]) * sign[i] * values[i]
                offset += (new - dual[i]) * sign[i]
                moved = max(moved, abs(new - dual[i]))
                dual[i] = new
        if moved < 1e-3:
            break
    return weights, offset


@dataclass
class QualityModel:
    scale: np.ndarray
    weights: np.ndarray
    offset: float
    slope: float
    shift: float

    def margin(self, found: np.ndarray) -> float:
        scaled = self.scale[found]
        return float(self.weights[found] @ scaled / max(1e-9, np.linalg.norm(scaled))) + self.offset

    def score(self, text: bytes) -> float:
        return float(sigmoid(np.array(self.slope * self.margin(indicators(text)) + self.shift)))


def fit_quality(docs: DataFrame, labels: DataFrame, most: tuple[int, int] = (2000, 4000)) -> QualityModel:
    """A model fitted to up to ``most`` labelled documents of label 0 and of label 1; the
    held-out fold takes no part. With labels of one class only, every score is that class's."""
    texts, marks = labelled_sample(docs, labels, "quality", most)
    known = labels.where(~held_out(F.col("doc_id"))).agg(F.avg(F.col("quality").cast("double"))).first()[0]
    share = 0.5 if known is None else known
    nothing = np.zeros(1 << BITS)
    if len(set(marks.tolist())) < 2:
        return QualityModel(nothing, nothing, 0.0, 0.0, 6.0 * np.sign(share - 0.5))
    found = [indicators(t) for t in texts]
    # A quarter of each class is kept from the model, to calibrate it.
    unseen = np.zeros(len(marks), bool)
    for label in (0, 1):
        unseen[np.flatnonzero(marks == label)[3::4]] = True
    learnt = [f for f, u in zip(found, unseen, strict=True) if not u]
    scale = log_count_ratios(learnt, marks[~unseen])
    weights, offset = dual_coordinate_descent(learnt, marks[~unseen], scale, cost=1.0, passes=30)
    model = QualityModel(scale.astype(np.float32), weights.astype(np.float32), offset, 1.0, 0.0)
    margins = np.array([model.margin(f) for f, u in zip(found, unseen, strict=True) if u])
    model.slope, model.shift = calibrate(4 * margins, marks[unseen], share)
    model.slope *= 4
    return model


def quality_scores(spark: SparkSession, docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and quality (0 to 1) of every row of ``docs``, over its whole text.

    A null text scores like an empty one. Rows may repeat; other columns are ignored."""
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], ["doc_id", "quality"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty(docs["text"]).cast("binary").alias("text"))
    return texts.mapInArrow(score, "doc_id long, quality double")
