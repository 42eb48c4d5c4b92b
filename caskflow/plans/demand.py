"""Sales over time: weekday patterns per vendor and expected units per brand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD = 28
# Weight of a period's units next to those of the period after it.
FADE = 0.8


def sales_seasonality(sales: DataFrame) -> DataFrame:
    """Each vendor's daily sales, split into the seven-day trend around the day, the pattern of
    its weekdays and the remainder. Days without sales count as 0."""
    ends = sales.agg(F.struct(F.min("SalesDate").alias("first"), F.max("SalesDate").alias("last"))).scalar()
    sold = sales.groupBy("VendorNo", F.col("SalesDate").alias("day")).agg(F.sum("SalesDollars").alias("sold"))
    calendar = sold.select("VendorNo").distinct().select(
        "VendorNo", F.explode(F.sequence(ends["first"], ends["last"])).alias("day")
    )
    dollars = F.coalesce("sold", F.lit(0)).cast("decimal(25,4)").alias("SalesDollars")
    daily = calendar.join(sold, ["VendorNo", "day"], "left").select("VendorNo", "day", dollars)
    week = Window.partitionBy("VendorNo").orderBy("day").rowsBetween(-3, 3)
    trend = F.when(F.count(F.lit(1)).over(week) == 7, F.sum("SalesDollars").over(week).cast("double") / 7)
    weekday = F.weekday("day")
    daily = daily.withColumn("trend", trend).withColumn("weekday", weekday)
    means = daily.groupBy("VendorNo", "weekday").agg(F.avg(F.col("SalesDollars").cast("double") - F.col("trend")).alias("mean"))
    vendor = Window.partitionBy("VendorNo")
    effect = F.when(F.count("mean").over(vendor) == 7, F.col("mean") - F.avg("mean").over(vendor))
    effects = means.select("VendorNo", "weekday", effect.alias("weekday_effect"))
    return daily.join(effects, ["VendorNo", "weekday"]).select(
        "VendorNo", "day", "SalesDollars", "trend", "weekday_effect",
        (F.col("SalesDollars").cast("double") - F.col("trend") - F.col("weekday_effect")).alias("remainder"),
    )


def _expected(first: Column, last: Column) -> Column:
    """Units expected in the period after ``last``: the mean of all whole periods from ``first``
    to ``last``, in which older periods weigh less. A shorter history is scaled up."""
    days = F.datediff(last, first) + 1
    periods = F.greatest(F.floor(days / PERIOD), F.lit(1))
    age = F.floor(F.datediff(last, "SalesDate") / PERIOD)
    weight = F.when((age >= 0) & (age < periods), F.pow(F.lit(FADE), age))
    total = (1 - F.pow(F.lit(FADE), periods)) / (1 - FADE)
    scale = F.lit(float(PERIOD)) / F.least(days, F.lit(PERIOD))
    units = F.sum(F.col("SalesQuantity") * weight)
    return F.when(days > 0, F.greatest(F.coalesce(units * scale / total, F.lit(0.0)), F.lit(0.0))).otherwise(0.0)


def brand_demand_forecast(sales: DataFrame) -> DataFrame:
    """Units of each brand expected in the four weeks after the last sale, and a back-test:
    what the same method expected of the last four weeks, next to what they sold."""
    ends = sales.agg(F.struct(F.min("SalesDate").alias("first"), F.max("SalesDate").alias("last"))).scalar()
    first, last = ends["first"], ends["last"]
    recent = F.datediff(last, "SalesDate") < PERIOD
    return sales.groupBy("Brand").agg(
        F.coalesce(F.sum(F.when(recent, F.col("SalesQuantity"))), F.lit(0)).cast("long").alias("actual"),
        _expected(first, F.date_sub(last, PERIOD)).alias("backtest"),
        _expected(first, last).alias("forecast"),
    )
