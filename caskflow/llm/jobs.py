"""Runnable jobs on a folder of Parquet tables: each takes a session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.llm.chat import conversation_digests, format_conversations
from caskflow.llm.exact_dedup import exact_copies
from caskflow.llm.importance import resample_by_importance
from caskflow.llm.labelled import held_out
from caskflow.llm.mixing import mix_sources, taken_words
from caskflow.llm.near_dedup import near_copies
from caskflow.llm.packing import pack_pieces
from caskflow.llm.personal_data import find_personal_data, personal_data_report
from caskflow.llm.quality_classifier import fit_quality, quality_scores
from caskflow.llm.quality_rules import judge_quality
from caskflow.llm.token_counts import token_counts
from caskflow.llm.tokens import token_pieces
from caskflow.llm.toxicity import fit_toxicity, toxicity_scores
from caskflow.llm.url_filter import judge_urls
from caskflow.llm.whitening import whiten
from caskflow.sources.tables import read_table


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return exact_copies(spark, read_table(spark, folder, "documents"))


def mix_to_target_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mixture of 150% of the corpus takes from each document."""
    return taken_words(*mix_sources(spark, read_table(spark, folder, "documents")))


def pack_into_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed 2048-token sequences."""
    pieces = token_pieces(spark, read_table(spark, folder, "documents"))
    return pack_pieces(spark, pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def score_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document by a network fitted to the labelled ones."""
    docs = read_table(spark, folder, "documents")
    network = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return toxicity_scores(spark, docs, network).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"),
    )


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_copies(spark, read_table(spark, folder, "documents"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return judge_quality(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def format_chats(conversations: DataFrame) -> DataFrame:
    """What reads back from the training text of each conversation."""
    return conversation_digests(format_conversations(conversations))


def score_quality(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Quality of every document by a classifier fitted to the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return quality_scores(spark, docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= threshold).cast("int").alias("predicted"),
    )


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word pieces of every document."""
    return token_counts(spark, read_table(spark, folder, "documents"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for every page's URL."""
    return judge_urls(spark, read_table(spark, folder, "pages"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight principal components, scaled to unit variance."""
    return whiten(spark, read_table(spark, folder, "embeddings"))


def report_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds email or IP addresses, card or phone numbers."""
    return personal_data_report(find_personal_data(spark, read_table(spark, folder, "documents")))


def resample_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn because they read most like the benchmark's texts."""
    return resample_by_importance(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
