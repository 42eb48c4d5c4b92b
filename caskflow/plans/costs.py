"""Profit of sales by what the goods last cost when they were sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def margin_at_purchase_cost(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every sales line with the unit cost and date of the latest purchase of its vendor and
    brand up to the day of sale, and the profit and margin by that cost.

    Of several purchases on a day the dearest counts; free samples and returns don't. Lines
    without an earlier purchase have no cost, date, profit or margin.

    The cost is looked up for each day on which a brand was sold, not for each line, so a brand
    takes no more rows in one task than there are days; the lines then join by vendor, brand and
    day, which also spreads a brand that holds much of all sales."""
    key = ("VendorNo", "Brand", "SalesDate")
    bought = (
        purchases.where("PurchasePrice > 0 and Quantity > 0")
        .groupBy(F.col("VendorNumber").alias("VendorNo"), "Brand", F.col("ReceivingDate").alias("SalesDate"))
        .agg(F.max("PurchasePrice").alias("cost"))
        .select(*key, F.struct(F.col("cost").alias("UnitCost"), F.col("SalesDate").alias("CostDate")).alias("bought"))
    )
    sold = sales.select(*key).distinct()
    days = bought.unionByName(sold, allowMissingColumns=True).groupBy(*key).agg(F.max("bought").alias("bought"))
    so_far = Window.partitionBy("VendorNo", "Brand").orderBy("SalesDate").rowsBetween(Window.unboundedPreceding, 0)
    known = days.select(*key, F.last("bought", ignorenulls=True).over(so_far).alias("bought"))
    profit = (F.col("SalesDollars") - F.col("SalesQuantity") * F.col("bought.UnitCost")).cast("decimal(25,4)")
    margin = F.when(F.col("SalesDollars") == 0, F.lit(0.0)).otherwise(
        F.col("GrossProfit").cast("double") / F.nullif(F.col("SalesDollars").cast("double"), F.lit(0.0)) * 100
    )
    lines = sales.select("VendorNo", "Brand", "Store", "SalesDate", "SalesQuantity", "SalesDollars")
    return (
        lines.join(known, list(key), "left")
        .withColumn("GrossProfit", profit)
        .select(
            "VendorNo", "Brand", "Store", "SalesDate", "SalesQuantity", "SalesDollars",
            "bought.UnitCost", "bought.CostDate", "GrossProfit",
            F.when(F.col("GrossProfit").isNotNull(), margin).alias("ProfitMargin"),
        )
    )
