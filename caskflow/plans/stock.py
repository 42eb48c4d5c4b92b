"""Stock on hand, from purchase lines less sales lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["VendorNumber", "Brand"]
# Standard normal quantile that covers demand in 95% of cases.
COVER_95 = 1.645


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("long")


def stock_ageing(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Units that each vendor's brands still hold, their cost, the date of the oldest and
    their mean age in days, when the oldest stock sells first. Returns to the vendor use up
    stock like sales do. Pairs without unsold stock give no row."""
    sold = sales.groupBy(F.col("VendorNo").alias("VendorNumber"), "Brand").agg(_total("SalesQuantity").alias("sold"))
    # Lots of the same date and price are one lot, so a pair has few however many its lines.
    lots = purchases.groupBy(*PAIR, "ReceivingDate", "PurchasePrice").agg(
        F.coalesce(F.sum(F.when(F.col("Quantity") > 0, F.col("Quantity"))), F.lit(0)).alias("bought"),
        F.coalesce(F.sum(F.when(F.col("Quantity") < 0, -F.col("Quantity"))), F.lit(0)).alias("returned"),
    )
    pair = Window.partitionBy(*PAIR)
    lots = lots.select(
        "*",
        F.sum("returned").over(pair).alias("all_returned"),
        F.sum("bought").over(pair.orderBy("ReceivingDate", "PurchasePrice")).alias("so_far"),
    )
    gone = F.greatest(F.coalesce("sold", F.lit(0)) + F.col("all_returned"), F.lit(0))
    left = F.least(F.col("bought"), F.col("so_far") - gone)
    latest = F.greatest(purchases.agg(F.max("ReceivingDate")).scalar(), sales.agg(F.max("SalesDate")).scalar())
    age = F.datediff(latest, "ReceivingDate")
    return (
        lots.join(sold, PAIR, "left")
        .withColumn("left", left)
        .where("left > 0")
        .groupBy(*PAIR)
        .agg(
            F.sum("left").cast("long").alias("units"),
            F.sum(F.col("left") * F.col("PurchasePrice")).cast("decimal(25,4)").alias("value"),
            F.min("ReceivingDate").alias("oldest_received"),
            (F.sum(F.col("left") * age).cast("double") / F.sum("left")).alias("mean_age_days"),
        )
    )


def reorder_points(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """The stock level at which to reorder each brand from its vendor: expected demand while
    the order is on its way, plus a reserve for days that sell more and orders that take longer."""
    days = sales.agg((F.datediff(F.max("SalesDate"), F.min("SalesDate")) + 1).cast("double")).scalar()
    daily = sales.groupBy(F.col("VendorNo").alias("VendorNumber"), "Brand", "SalesDate").agg(
        _total("SalesQuantity").alias("units")
    )
    demand = daily.groupBy(*PAIR).agg(
        F.sum("units").alias("sold"), F.sum(F.col("units").cast("double") * F.col("units")).alias("squares")
    )
    lead = F.datediff("ReceivingDate", "PODate")
    leads = purchases.groupBy("VendorNumber").agg(
        F.avg(lead).alias("lead_days"), F.coalesce(F.var_samp(lead), F.lit(0.0)).alias("lead_variance")
    )
    pairs = purchases.groupBy(*PAIR).agg(_total("Quantity").alias("bought"))
    sold = F.coalesce("sold", F.lit(0))
    spread = (F.col("squares") - sold * (sold / days)) / (days - 1)
    found = pairs.join(demand, PAIR, "left").join(leads, "VendorNumber").select(
        *PAIR,
        F.coalesce(sold / days, F.lit(0.0)).alias("daily_demand"),
        "lead_days",
        "lead_variance",
        F.when((days > 1) & (spread > 0), spread).otherwise(0.0).alias("demand_variance"),
        (F.col("bought") - sold).alias("on_hand"),
    )
    variance = F.col("lead_days") * F.col("demand_variance") + F.col("daily_demand") ** 2 * F.col("lead_variance")
    point = F.when(variance >= 0, F.col("daily_demand") * F.col("lead_days") + COVER_95 * F.sqrt(variance))
    return found.withColumn("reorder_point", point).select(
        *PAIR, "daily_demand", "lead_days", "reorder_point", "on_hand", (F.col("on_hand") < F.col("reorder_point")).alias("reorder")
    )
