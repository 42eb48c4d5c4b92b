"""Bounded samples of labelled documents, for classifiers that are fitted on the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskflow.llm.words import text_or_empty

FOLDS = 4
HELD_OUT_FOLD = 2


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, most: tuple[int, int]
) -> tuple[list[bytes], np.ndarray]:
    """Whole texts and labels of up to ``most`` documents with label 0 and with label 1, all
    outside the held-out fold.

    The documents with the smallest hash are taken, so the sample is the same in every run.
    Rows without a label are left out.
    """
    usable = labels.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), F.col(label).alias("label"))
    order = F.xxhash64("id")
    chosen = [usable.where(F.col("label") == c).orderBy(order, "id").limit(most[c]) for c in (0, 1)]
    # So many ids at most, so the broadcast is bounded by the parameter.
    wanted = F.broadcast(chosen[0].unionByName(chosen[1]))
    rows = (
        docs.select("doc_id", text_or_empty(docs["text"]).cast("binary").alias("text"))
        .join(wanted, F.col("doc_id") == F.col("id"))
        .select("id", "text", "label")
        .collect()
    )
    rows.sort(key=lambda r: (r["id"], bytes(r["text"])))
    return [bytes(r["text"]) for r in rows], np.array([r["label"] for r in rows], np.float64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def calibrate(scores: np.ndarray, labels: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and offset that turn scores into log-odds of label 1, by regularised logistic
    regression, where ``share`` of all documents have label 1."""
    weight = np.where(labels == 1, share / max(1, (labels == 1).sum()), (1 - share) / max(1, (labels == 0).sum()))
    weight *= len(labels)
    x = np.column_stack([scores, np.ones(len(scores))])
    beta = np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(x @ beta)
        slope = x.T @ (weight * (p - labels)) + [beta[0] - 1, 0.0]
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag([1.0, 1e-3])
        beta = beta - np.clip(np.linalg.solve(curve, slope), -1, 1)
    return float(max(beta[0], 1e-3)), float(beta[1])
