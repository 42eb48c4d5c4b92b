"""Conversations rendered as training text that parses back to the same turns.

A turn is ``<|turn|>role<|says|>text<|end|>``. The rendered turn is parsed again; where the
parser doesn't recover the source, the content holds control strings, and it is escaped: a
backslash goes behind the first character of each control string, also of those that have
backslashes there already, so that taking one away restores any text. The escaped turn is
parsed again too, and formatting fails if it differs from the source.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
# Strings that this template or common tokenizers read as control tokens.
CONTROL = [TURN, SAYS, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
           "<|im_start|>", "<|im_end|>", "<|startoftext|>", "<|endoftext|>"]
_REST = "|".join(re.escape(c[1:]) for c in sorted(CONTROL, key=len, reverse=True))
_CONTROL = "|".join(re.escape(c) for c in sorted(CONTROL, key=len, reverse=True))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*(?:{_REST}))", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*(?:{_REST}))", "$1$2")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN), role, F.lit(SAYS), text, F.lit(END))


def _parsed(turn: Column) -> Column:
    """(role, text) of a turn without its end mark."""
    parts = F.split(turn, re.escape(SAYS), 2)
    return F.struct(
        unescape(F.replace(parts[0], F.lit(TURN), F.lit(""))).alias("role"), unescape(F.get(parts, F.lit(1))).alias("text")
    )


def parse_turn(turn: Column) -> Column:
    """(role, text) of one rendered turn; null when it holds other control strings than its
    own three marks."""
    inner = F.left(turn, F.char_length(turn) - len(END))
    return F.when(F.regexp_count(turn, F.lit(_CONTROL)) == 3, _parsed(inner))


def parse_conversation(formatted: Column) -> Column:
    """The turns (role, text) of a rendered conversation, in order."""
    turns = F.split(formatted, re.escape(END))
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), _parsed)


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, n_turns, formatted and loss_spans.

    ``turns`` has conv_id, turn, role and text. Turns come in order of ``turn``, then role,
    then text; nulls come first, and a null role or text is empty. Repeated rows are turns of
    their own; other columns are ignored. ``loss_spans`` marks, in code points, the texts of
    the role ``learn_from``: start (from 0) and length within ``formatted``.
    """
    filled = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    plain = render(F.col("role"), F.col("text"))
    same = parse_turn(plain).eqNullSafe(F.struct("role", "text"))
    rendered = filled.withColumn("same", same).select(
        "conv_id",
        "turn",
        "role",
        "text",
        "same",
        F.when(F.col("same"), F.col("role")).otherwise(escape(F.col("role"))).alias("safe_role"),
        F.when(F.col("same"), F.col("text")).otherwise(escape(F.col("text"))).alias("safe_text"),
    )
    size = F.char_length("safe_role") + F.char_length("safe_text") + len(TURN + SAYS + END)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.coalesce(F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    start = before + F.char_length("safe_role") + len(TURN + SAYS)
    safe = render(F.col("safe_role"), F.col("safe_text"))
    reads_back = F.col("same") | parse_turn(safe).eqNullSafe(F.struct("role", "text"))
    placed = rendered.select(
        "conv_id",
        F.row_number().over(order).alias("place"),
        F.when(reads_back, safe).otherwise(F.raise_error(F.lit("An escaped turn doesn't read back."))).alias("rendered"),
        F.when(
            F.col("role") == learn_from,
            F.struct(start.cast("int").alias("start"), F.char_length("safe_text").alias("length")),
        ).alias("span"),
    )
    return (
        placed.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("place", "rendered", "span"))).alias("turns"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.array_join("turns.rendered", "").alias("formatted"),
            F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
        )
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: the number of turns and a digest
    of all roles and texts, and the size and digest of the text under the loss mask."""
    read = formatted.select(
        "conv_id",
        parse_conversation(F.col("formatted")).alias("turns"),
        F.array_join(
            F.transform(
                "loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))
            ),
            "",
        ).alias("loss"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
