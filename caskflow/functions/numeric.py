"""Numeric expressions: guarded and unguarded ratios, money casts and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caskflow.schemas import MONEY


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: str | Column) -> Column:
    """Cast to the stored money type, decimal(15,4)."""
    return _col(c).cast(MONEY)


def exact_ratio(num: str | Column, den: str | Column, scale: int = 4) -> Column:
    """num / den in exact decimal arithmetic, rounded half-up; 0 for a zero divisor.

    Both sides are cast to decimal(20,4), so the quotient carries 18 decimals before
    the final rounding.
    """
    n = _col(num).cast("decimal(20,4)")
    d = _col(den).cast("decimal(20,4)")
    return F.when(d != 0, F.round(n / d, scale)).otherwise(F.lit(0))


def unguarded_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double with float semantics: x/0 is +inf or -inf, 0/0 is null."""
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    return (
        F.when(d != 0, n / d)
        .when(n > 0, F.lit(float("inf")))
        .when(n < 0, F.lit(float("-inf")))
        .otherwise(F.lit(None).cast("double"))
    )


def safe_double_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double; null when the divisor is 0 or null."""
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    return F.when(d != 0, n / d)


def round_half_even(c: str | Column, places: int = 2) -> Column:
    """Round a double the way NumPy does: rint(x * 10^p) / 10^p."""
    scale = float(10**places)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)
