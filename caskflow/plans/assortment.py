"""How many different brands stores sell, from small daily summaries.

A store's day is kept as a sketch of the brands sold. Sketches of any days merge into one
that estimates their distinct brands, so a new question reads no sales lines. Merging a day
twice changes nothing: an append that ran again, or late lines of an earlier day, do no harm.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 registers: a standard error of 0.8 %, so 5 % is six standard errors.
REGISTERS_LOG2 = 14


def add_daily_brands(sales: DataFrame, location: str) -> None:
    """Append one summary per store and day of ``sales`` to those stored at ``location``."""
    sketch = F.hll_sketch_agg("Brand", F.lit(REGISTERS_LOG2)).alias("brands")
    days = sales.where("Brand IS NOT NULL").groupBy("Store", F.col("SalesDate").alias("day")).agg(sketch)
    days.write.mode("append").parquet(location)


def _distinct_brands():
    return F.hll_sketch_estimate(F.hll_union_agg("brands")).alias("brands")


def brands_between(daily: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """Distinct brands per store from ``first`` to ``last``, both included."""
    return daily.where(F.col("day").between(first, last)).groupBy("Store").agg(_distinct_brands())


def brands_by_period(daily: DataFrame) -> DataFrame:
    """Distinct brands per store in each calendar month, quarter and year with sales."""
    periods = [
        F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in ("month", "quarter", "year")
    ]
    spans = daily.where("day IS NOT NULL").select("Store", "brands", F.explode(F.array(*periods)).alias("span"))
    return spans.groupBy("Store", "span.period", "span.period_start").agg(_distinct_brands())
