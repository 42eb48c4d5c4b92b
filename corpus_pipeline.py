"""Turns a documents table into packed training sequences.

Toxic documents go, then exact copies, then all but one of each class of near copies; what is
left is mixed to target weights by source and packed into token sequences. Each stage is
written as Parquet and read again by the next.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from caskflow.llm.exact_dedup import drop_exact_copies
from caskflow.llm.mixing import mixed_documents
from caskflow.llm.near_dedup import drop_near_copies
from caskflow.llm.packing import pack_pieces
from caskflow.llm.tokens import token_pieces
from caskflow.llm.toxicity import drop_toxic
from caskflow.session import materialize
from caskflow.sources.tables import read_table

BATCH_BYTES = "4m"  # of rows that a task hands to Python together; Spark's own limit is 64m

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with a bound on the texts that its tasks hold at once, on both sides of the
    way to Python and back."""

    @wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, folder)

    return bounded


@in_small_batches
def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that aren't toxic."""
    return drop_toxic(spark, docs, read_table(spark, folder, "labels"))


@in_small_batches
def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(spark, docs)


@in_small_batches
def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    return drop_near_copies(spark, docs)


@in_small_batches
def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents and parts of documents, as often as the mixture takes them."""
    return mixed_documents(spark, docs)


@in_small_batches
def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their sequence and place in it."""
    return pack_pieces(spark, token_pieces(spark, docs))


STAGES = [
    ("toxicity", toxicity),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, folder), f"pipeline_{name.replace(' ', '_')}")
    return docs
