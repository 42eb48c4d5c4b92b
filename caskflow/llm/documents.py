"""Removal of documents and of repeated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caskflow.llm.words import SEPARATORS, text_or_empty
from caskflow.session import materialize


def letters(text: Column) -> Column:
    """A text without separators; null counts as empty."""
    return F.regexp_replace(text_or_empty(text), SEPARATORS, "")


def text_key(text: Column) -> Column:
    """Tells apart the texts of rows that share a doc_id."""
    return F.xxhash64(letters(text))


def drop_documents(
    spark: SparkSession, docs: DataFrame, dropped: DataFrame, broadcast_rows: int = 1_000_000
) -> DataFrame:
    """``docs`` without the rows whose doc_id and text are in ``dropped`` (doc_id, text_key);
    all columns stay.

    Up to ``broadcast_rows`` ids are broadcast, so that no text moves; beyond it both sides
    are shuffled by id."""
    keys = dropped.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct()
    keys = materialize(spark, keys, "dropped_documents")
    same = (docs["doc_id"] == keys["id"]) & (text_key(docs["text"]) == keys["key"])
    return docs.join(F.broadcast(keys) if keys.count() <= broadcast_rows else keys, same, "left_anti")


def drop_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one row, the longest, of those that have both the doc_id and the text in
    common but for separators. Rows without a doc_id all stay.

    Only ids are counted, and texts are compared only where an id repeats."""
    ids = docs.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("id")).count().where("count > 1")
    ids = materialize(spark, ids.select("id"), "repeated_ids")
    if ids.isEmpty():
        return docs
    repeated = docs["doc_id"] == ids["id"]
    number = "_" + max(docs.columns, key=len)
    order = Window.partitionBy("doc_id", letters(docs["text"])).orderBy(F.char_length("text").desc())
    one = docs.join(ids, repeated, "left_semi").withColumn(number, F.row_number().over(order)).where(F.col(number) == 1)
    return docs.join(ids, repeated, "left_anti").unionByName(one.drop(number))
