"""Monthly sales from the raw sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def monthly_sales(retail_sales: DataFrame) -> DataFrame:
    """Lines, units and dollars per calendar month of SalesDate (first day, a date)."""
    return (
        retail_sales.where(F.col("SalesDate").isNotNull())
        .groupBy(F.trunc("SalesDate", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("SalesQuantity"), F.lit(0)).cast("long").alias("SalesQuantity"),
            F.coalesce(F.sum("SalesDollars"), F.lit(0)).cast("decimal(25,4)").alias("SalesDollars"),
        )
    )


def with_growth(monthly: DataFrame) -> DataFrame:
    """Add month-on-month growth in percent against the calendar month before; null
    when that month has no rows or no sales. The months table is small (one row per
    month), so it is matched to itself by a join rather than an ordered window."""
    prev = monthly.select(
        F.add_months("month", 1).alias("_next"), F.col("SalesDollars").alias("_prev")
    )
    joined = monthly.join(prev, monthly["month"] == prev["_next"], "left")
    growth = F.when(
        F.col("_prev") != 0,
        (F.col("SalesDollars") - F.col("_prev")).cast("double") / F.col("_prev").cast("double") * F.lit(100.0),
    )
    return joined.select("month", "lines", "SalesQuantity", "SalesDollars", growth.alias("growth"))


def sales_trend(retail_sales: DataFrame) -> DataFrame:
    """Monthly sales totals with month-on-month growth."""
    return with_growth(monthly_sales(retail_sales))


def sales_by_every_level(sales: DataFrame) -> DataFrame:
    """Sales totals by store, vendor and month, by any two or one of them, and over all; the
    columns that a level doesn't use are null. Missing amounts count as 0.

    Lines are summed at the finest level first, so only those sums are repeated per level."""
    amounts = ("SalesQuantity", "SalesDollars", "ExciseTax")
    finest = sales.groupBy("Store", "VendorNo", F.trunc("SalesDate", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in amounts]
    )
    totals = finest.cube("Store", "VendorNo", "month").agg(F.sum("lines").alias("lines"), *[F.sum(c).alias(c) for c in amounts])
    # Over no sales at all there is no total either.
    return totals.where(F.col("lines").isNotNull()).select(
        "Store", "VendorNo", "month", "lines", "SalesQuantity", *[F.col(c).cast("decimal(25,4)").alias(c) for c in amounts[1:]]
    )
