"""Questions about vendor invoices. Rows that repeat a purchase order are one invoice."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vendor_payment_lag(invoices: DataFrame) -> DataFrame:
    """Days from invoice to payment per vendor: mean, median and maximum over its paid
    invoices, with the number of all invoices and of unpaid ones."""
    lag = F.datediff(F.max("PayDate"), F.max("InvoiceDate"))
    orders = invoices.groupBy("PONumber").agg(F.max("VendorNumber").alias("VendorNumber"), lag.alias("days"))
    return orders.groupBy("VendorNumber").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(F.col("days").isNull()).alias("unpaid"),
        F.avg("days").alias("mean_days"),
        # Whole days take few distinct values, and those are all that the median keeps.
        F.percentile("days", F.lit(0.5)).alias("median_days"),
        F.max("days").alias("max_days"),
    )


def net_profit_by_vendor_brand(purchases: DataFrame, sales: DataFrame, invoices: DataFrame) -> DataFrame:
    """Profit per vendor and brand after freight and excise tax.

    An order's freight is shared over its purchase lines in proportion to their positive
    dollars, or equally where none has any. Lines are summed per order, vendor and brand
    before they meet the freight."""
    freight = invoices.groupBy("PONumber").agg(F.coalesce(F.max("Freight"), F.lit(0)).cast("double").alias("freight"))
    lines = purchases.groupBy("PONumber", "VendorNumber", "Brand").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Dollars").alias("dollars"),
        F.coalesce(F.sum(F.when(F.col("Dollars") > 0, F.col("Dollars"))), F.lit(0)).cast("double").alias("paid"),
    )
    orders = lines.groupBy("PONumber").agg(F.sum("lines").alias("all_lines"), F.sum("paid").alias("all_paid"))
    share = F.when(F.col("all_paid") > 0, F.try_divide("paid", "all_paid")).otherwise(F.col("lines") / F.col("all_lines"))
    bought = (
        lines.join(orders.join(freight, "PONumber"), "PONumber", "left")
        .groupBy("VendorNumber", "Brand")
        .agg(
            F.coalesce(F.sum("dollars"), F.lit(0)).cast("decimal(25,4)").alias("PurchaseDollars"),
            F.coalesce(F.sum(F.col("freight") * share), F.lit(0.0)).alias("Freight"),
        )
    )
    sold = sales.groupBy(F.col("VendorNo").alias("VendorNumber"), "Brand").agg(
        F.sum("SalesDollars").alias("sales"), F.sum("ExciseTax").alias("tax")
    )
    found = bought.join(sold, ["VendorNumber", "Brand"], "left").select(
        "VendorNumber",
        "Brand",
        "PurchaseDollars",
        "Freight",
        F.coalesce("sales", F.lit(0)).cast("decimal(25,4)").alias("SalesDollars"),
        F.coalesce("tax", F.lit(0)).cast("decimal(25,4)").alias("ExciseTax"),
    )
    before = (F.col("SalesDollars") - F.col("PurchaseDollars") - F.col("ExciseTax")).cast("double")
    return found.withColumn("NetProfit", before - F.col("Freight"))


def suspected_double_invoices(invoices: DataFrame, days: int = 7, percent: int = 1) -> DataFrame:
    """Pairs of invoices in which a vendor seems to bill the same goods twice: the same
    quantity, dates at most ``days`` apart and positive amounts that differ by at most
    ``percent`` of the larger one. The invoice with the lower order number comes first.

    Invoices meet in bins of dates and of amounts, so one is only compared with those of
    about the same week and amount, however many its vendor sends."""
    once = invoices.where("Dollars > 0").dropDuplicates(["PONumber"])
    week = F.floor(F.unix_date("InvoiceDate") / (days + 1))
    # A bin of amounts is as wide as the greatest difference, with a little room for rounding.
    amount = F.floor(F.log(F.col("Dollars").cast("double")) / (-1.001 * math.log(1 - percent / 100)))
    columns = ("PONumber", "InvoiceDate", "Dollars")
    earlier = once.select("VendorNumber", "Quantity", week.alias("week"), amount.alias("amount"), F.struct(*columns).alias("one"))
    later = once.select(
        "VendorNumber", "Quantity", F.struct(*columns).alias("other"), amount.alias("at"), F.explode(F.array(week - 1, week)).alias("week")
    ).select("VendorNumber", "Quantity", "other", "week", F.explode(F.array(*[F.col("at") + k for k in (-1, 0, 1)])).alias("amount"))
    one, other = F.col("one"), F.col("other")
    apart = F.datediff(other["InvoiceDate"], one["InvoiceDate"])
    # Of two invoices of one day, the lower order number counts as the earlier one.
    ordered = (apart > 0) | ((apart == 0) & (one["PONumber"] < other["PONumber"]))
    close = 100 * F.abs(one["Dollars"] - other["Dollars"]) <= percent * F.greatest(one["Dollars"], other["Dollars"])
    low = F.when(one["PONumber"] < other["PONumber"], one).otherwise(other)
    high = F.when(one["PONumber"] < other["PONumber"], other).otherwise(one)
    return (
        earlier.join(later, ["VendorNumber", "Quantity", "week", "amount"])
        .where(ordered & (apart <= days) & close)
        .select("VendorNumber", low.alias("low"), high.alias("high"))
        .select(
            "VendorNumber", "low.PONumber", F.col("high.PONumber").alias("OtherPONumber"),
            "low.InvoiceDate", F.col("high.InvoiceDate").alias("OtherInvoiceDate"),
            "low.Dollars", F.col("high.Dollars").alias("OtherDollars"),
        )
    )
