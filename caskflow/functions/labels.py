"""Readable labels for money amounts: ' 1.50 M', ' 2.35 K', '950.0'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal_text(c: str | Column) -> Column:
    """Shortest plain text of a decimal, keeping at least one decimal: 950 -> '950.0'."""
    text = _col(c).cast("decimal(38,4)").cast("string")
    trimmed = F.regexp_replace(text, r"0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def compact_amount(c: str | Column) -> Column:
    """Millions as ' 1.50 M', thousands as ' 2.35 K', anything smaller (or negative)
    in its plain form. The amount is expected to be a decimal."""
    amount = _col(c)
    as_double = amount.cast("double")
    return (
        F.when(amount >= 1_000_000, F.format_string(" %.2f M", as_double / 1_000_000.0))
        .when(amount >= 1_000, F.format_string(" %.2f K", as_double / 1_000.0))
        .otherwise(plain_decimal_text(amount))
    )
