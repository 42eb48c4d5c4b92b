"""Exact copies by most-significant-digit radix partitioning.

A document's key is its normalised byte string (ASCII separators deleted) with its length
in front. Documents are split by the leading digit of that key, then each group of two or
more by the next run of bytes, and so on, until a group is a single document or has no
bytes left. Documents that end in the same group agree in every byte, so no digest takes
part in the comparison. Digits grow from round to round, so even very long texts take few
rounds, and the text itself is only moved for documents that still share all they showed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.llm.documents import drop_documents, drop_repeats, letters, text_key
from caskflow.llm.words import text_or_empty
from caskflow.session import materialize

FIRST_DIGIT = 64
NEXT_DIGIT = 8192
DIGIT_GROWTH = 16


def _split(state: DataFrame, digit: int) -> DataFrame:
    """One radix step: the groups that (group, digit) still shares, named by their
    first document. Copies collapse on the map side; a hot group's rows meet only one row
    in the join, so adaptive execution can split them."""
    shared = (
        state.groupBy("group", "digit")
        .agg(F.min("name").alias("next_group"), F.count(F.lit(1)).alias("members"))
        .where(F.col("members") > 1)
        .drop("members")
    )
    return state.join(shared, ["group", "digit"]).select(
        "name",
        "doc_id",
        "chars",
        F.col("next_group").alias("group"),
        F.when(F.octet_length("rest") > digit, F.expr(f"substring(rest, {digit + 1})")).alias("rest"),
    )


def exact_copies(spark: SparkSession, docs: DataFrame, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Group documents whose texts are equal once ASCII separators are deleted.

    Returns one row per row of ``docs``: doc_id, keep_id (the group's document with the
    most code points in its original text, then the smallest doc_id), group_size, kept and
    text_sha256 of the normalised text (reported, not compared). A null text counts as
    empty. Different texts under one doc_id are told apart, as if they had two; rows that repeat
    the text as well count as copies and share one answer. A row without a doc_id is a group of
    its own. Other columns are ignored.

    ``broadcast_rows``: up to so many candidate ids are broadcast to fetch their texts;
    beyond it the texts are fetched by a shuffled join.
    """
    texts = docs.select(
        docs["doc_id"],
        F.char_length(text_or_empty(docs["text"])).cast("long").alias("chars"),
        text_key(docs["text"]).alias("text_key"),
        letters(docs["text"]).cast("binary").alias("bytes"),
    )
    heads = materialize(
        spark,
        texts.select(
            "doc_id",
            "chars",
            "text_key",
            F.struct("doc_id", "text_key").alias("name"),
            F.octet_length("bytes").cast("long").alias("length"),
            F.substring("bytes", 1, FIRST_DIGIT).alias("digit"),
            F.sha2("bytes", 256).alias("text_sha256"),
        ),
        "radix_heads",
    )
    named = heads.where(F.col("doc_id").isNotNull())
    shared = (
        named.groupBy("length", "digit")
        .agg(F.min("name").alias("group"), F.count(F.lit(1)).alias("members"))
        .where(F.col("members") > 1)
        .drop("members")
    )
    first = materialize(
        spark,
        named.join(shared, ["length", "digit"]).select("name", "doc_id", "length", "chars", "group"),
        "radix_first",
    )
    done = [first.where(F.col("length") <= FIRST_DIGIT).drop("length")]
    longer = first.where(F.col("length") > FIRST_DIGIT)
    candidates = longer.count()
    if candidates:
        wanted = longer.select("name", F.col("doc_id").alias("id"), "group").distinct()
        if candidates <= broadcast_rows:
            wanted = F.broadcast(wanted)
        state = texts.join(
            wanted,
            (texts["doc_id"] == wanted["id"]) & (texts["text_key"] == wanted["name"]["text_key"]),
        ).select(
            "name", "doc_id", "chars", "group",
            F.expr(f"substring(bytes, {FIRST_DIGIT + 1})").alias("rest"),
        )
        state = materialize(spark, state, "radix_texts")
        digit = NEXT_DIGIT
        while not state.isEmpty():
            step = _split(state.withColumn("digit", F.substring("rest", 1, digit)), digit)
            step = materialize(spark, step, "radix_step")
            done.append(step.where(F.col("rest").isNull()).drop("rest"))
            state = step.where(F.col("rest").isNotNull())
            digit *= DIGIT_GROWTH
    members = reduce(DataFrame.unionByName, done)
    best = members.groupBy(F.col("group").alias("best_group")).agg(
        F.max(F.struct("chars", (-F.col("doc_id")).alias("order"))).alias("best"),
        F.count(F.lit(1)).alias("group_size"),
    )
    answers = (
        members.select("name", "group")
        .distinct()
        .join(best, F.col("group") == F.col("best_group"))
        .select(
            F.col("name.doc_id").alias("id"),
            F.col("name.text_key").alias("id_key"),
            (-F.col("best.order")).alias("keep_id"),
            "group_size",
        )
    )
    joined = heads.join(
        answers,
        (heads["doc_id"] == answers["id"]) & (heads["text_key"] == answers["id_key"]),
        "left",
    )
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
        "text_key",
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts; all columns stay. Rows without a
    doc_id all stay."""
    left = drop_documents(spark, docs, exact_copies(spark, docs).where(~F.col("kept")))
    return drop_repeats(spark, left)
