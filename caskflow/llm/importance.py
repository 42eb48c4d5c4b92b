"""Documents resampled by how much their words look like those of target texts.

A text's features are its runs of one to three words, hashed into buckets. How often each
bucket occurs in the target texts and in the whole corpus gives the bucket a gain; the sum
of a document's gains is its log importance weight. Adding Gumbel noise to the weights and
taking the highest sums draws documents without replacement in proportion to their weights.
Buckets are CRC-32 checksums from position tables (:mod:`caskflow.llm.feature_hash`).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.llm.feature_hash import crc32_of_spans
from caskflow.llm.words import text_or_empty
from caskflow.operators.ranking import global_rank
from caskflow.session import materialize

BUCKETS = 10_000
LONGEST = 3  # words in a feature
CHUNK = 1 << 16  # bytes of text whose features are hashed together

# ASCII letters in lower case, digits and all bytes beyond ASCII stay; the rest separates words.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)
)


def word_spans(line: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word of a line in which single spaces separate words."""
    if not line:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    return np.r_[0, gaps + 1], np.r_[gaps, len(line)]


def feature_buckets(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket and text of every feature of the texts, and words per text, in portions.

    Short texts are hashed together, and a long one in several portions."""
    lines = [b" ".join(t.translate(WORD_BYTES).split()) for t in texts]
    held: list[int] = []
    size = 0
    for i, line in enumerate(lines):
        held.append(i)
        size += len(line) + 1
        if size >= CHUNK or i + 1 == len(lines):
            yield from _portions([lines[k] for k in held], np.array(held), len(texts))
            held, size = [], 0


def _portions(lines: list[bytes], numbers: np.ndarray, texts: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    worded = [i for i, line in enumerate(lines) if line]
    if not worded:
        return
    joined = b" ".join([lines[i] for i in worded])
    data = np.frombuffer(joined, np.uint8)
    starts, ends = word_spans(joined)
    words = np.array([lines[i].count(b" ") + 1 for i in worded])
    owner = np.repeat(numbers[worded], words)
    counts = np.bincount(owner, minlength=texts)
    step = max(1, CHUNK * len(starts) // len(data))
    for first in range(0, len(starts), step):
        buckets, owners = [], []
        for n in range(1, LONGEST + 1):
            from_word = np.arange(first, min(first + step, len(starts) - n + 1))
            from_word = from_word[owner[from_word] == owner[from_word + n - 1]]
            begin = starts[from_word]
            buckets.append(crc32_of_spans(data, begin, ends[from_word + n - 1] - begin) % np.uint32(BUCKETS))
            owners.append(owner[from_word])
        yield np.concatenate(buckets), np.concatenate(owners), counts if first == 0 else np.zeros_like(counts)


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Each task counts on its own and passes one row per bucket on."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets, _, _ in feature_buckets(batch.column(0).to_pylist()):
                found += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["bucket", "features"])

    texts = docs.select(text_or_empty(docs["text"]).cast("binary").alias("text"))
    counted = texts.mapInArrow(count, "bucket long, features long").groupBy("bucket").agg(F.sum("features").alias("features"))
    totals = np.zeros(BUCKETS, np.int64)
    for row in counted.collect():  # one row per bucket
        totals[row["bucket"]] = row["features"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the
    corpus, both with one feature added to every bucket."""
    whole, wanted = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * whole / ((s + 1) * wanted)))
            for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def importance_weights(spark: SparkSession, docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of every row of ``docs``."""
    shared = spark.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weight = (np.zeros(len(batch), np.int64) for _ in range(3))
            for buckets, owner, counts in feature_buckets(batch.column(1).to_pylist()):
                words += counts
                features += np.bincount(owner, minlength=len(batch))
                # Sums of whole numbers, exact in doubles.
                weight += np.bincount(owner, shared.value[buckets], len(batch)).astype(np.int64)
            columns = [batch.column(0), *map(pa.array, (words, features, weight))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty(docs["text"]).cast("binary").alias("text"))
    return texts.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample_by_importance(
    spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, by importance
    for the texts of ``target``.

    Returns one row per row of ``docs``: doc_id, n_features, weight, score (the weight with
    noise that depends on ``seed`` and doc_id alone) and rank (1 for the highest score; null
    for documents that aren't drawn; ties go to the smaller doc_id). Null and empty texts
    have no features and a weight of 0. Rows that repeat a doc_id are separate documents with
    the same noise; a null doc_id counts as an empty one and comes last among ties. An empty
    ``docs`` gives an empty result; an empty ``target`` favours rare features. Other columns
    are ignored.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(F.lit(-1000) * F.log(-F.log(uniform)))
    scored = importance_weights(spark, docs, gains).select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= least_words).alias("long_enough")
    )
    # Sorting samples its input first, which would hash every text again.
    scored = materialize(spark, scored, "importance")
    ranked = global_rank(scored, [F.col("long_enough").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()])
    drawn = ranked.agg(F.floor(F.count_if("long_enough") * percent / 100)).scalar()
    return ranked.select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank").cast("long")).alias("rank")
    )
