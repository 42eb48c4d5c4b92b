"""Running totals per vendor and brand, per vendor freight and per month, maintained
from streams of raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sales_vendor_brand_totals(sales_stream: DataFrame) -> DataFrame:
    """Running sales totals per (VendorNo, Brand); repeated lines count each time."""
    return sales_stream.groupBy("VendorNo", "Brand").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("SalesQuantity").alias("TotalSalesQuantity"),
        F.sum("ExciseTax").alias("TotalExciseTax"),
        F.sum("SalesPrice").alias("TotalSalesPrice"),
        F.sum("SalesDollars").alias("TotalSalesDollars"),
    )


def purchase_vendor_brand_totals(purchase_stream: DataFrame) -> DataFrame:
    """Running purchase totals and first and last receipt per (VendorNumber, Brand)."""
    return purchase_stream.groupBy("VendorNumber", "Brand").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").alias("TotalPurchaseQuantity"),
        F.sum("Dollars").alias("TotalPurchaseDollars"),
        F.min("ReceivingDate").alias("first_received"),
        F.max("ReceivingDate").alias("last_received"),
    )


def invoice_freight_by_vendor(invoice_stream: DataFrame) -> DataFrame:
    """Invoices and freight per vendor, counting each purchase order once.

    A row whose PONumber was seen before (in this or any earlier batch) is a repeat and
    is dropped; the seen set lives in the state store. Rows without a PONumber cannot be
    matched and are all kept."""
    keyed = invoice_stream.where(F.col("PONumber").isNotNull()).dropDuplicates(["PONumber"])
    unkeyed = invoice_stream.where(F.col("PONumber").isNull())
    kept = keyed.unionByName(unkeyed)
    return kept.groupBy("VendorNumber").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("Freight").alias("Freight"),
    )


def monthly_sales_totals(sales_stream: DataFrame) -> DataFrame:
    """Lines, units and dollars per calendar month of SalesDate. A late line updates
    the month of its own date; months are few, so their state stays small."""
    return (
        sales_stream.where(F.col("SalesDate").isNotNull())
        .groupBy(F.trunc("SalesDate", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("SalesQuantity"), F.lit(0)).cast("long").alias("SalesQuantity"),
            F.coalesce(F.sum("SalesDollars"), F.lit(0)).cast("decimal(25,4)").alias("SalesDollars"),
        )
    )
