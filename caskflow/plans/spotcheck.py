"""Spot checks of one vendor across the raw tables.

The vendor filter is pushed into the Parquet scan, so a check reads only the row
groups that can hold the vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _sum0(c: str, as_type: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(as_type).alias(c)


def vendor_purchases_by_brand(purchases: DataFrame, vendor: int) -> DataFrame:
    """One vendor's purchase lines summed per brand; a sum of only nulls is 0."""
    return (
        purchases.where(F.col("VendorNumber") == vendor)
        .groupBy("Brand")
        .agg(_sum0("PurchasePrice", "decimal(25,4)"), _sum0("Quantity", "long"), _sum0("Dollars", "decimal(25,4)"))
    )


def vendor_sales_by_brand(retail_sales: DataFrame, vendor: int) -> DataFrame:
    """One vendor's sales lines summed per brand; a sum of only nulls is 0."""
    return (
        retail_sales.where(F.col("VendorNo") == vendor)
        .groupBy("Brand")
        .agg(
            _sum0("SalesQuantity", "long"),
            _sum0("SalesPrice", "decimal(25,4)"),
            _sum0("ExciseTax", "decimal(25,4)"),
            _sum0("SalesDollars", "decimal(25,4)"),
        )
    )


def vendor_prices_by_brand(purchase_prices: DataFrame, vendor: int) -> DataFrame:
    """One vendor's price-list entries summed per brand; a brand listed twice sums both."""
    return (
        purchase_prices.where(F.col("VendorNumber") == vendor)
        .groupBy("Brand")
        .agg(_sum0("Price", "decimal(25,4)"), _sum0("PurchasePrice", "decimal(25,4)"))
    )


def vendor_invoices(vendor_invoice: DataFrame, vendor: int) -> DataFrame:
    """Every invoice row of one vendor, as stored."""
    return vendor_invoice.where(F.col("VendorNumber") == vendor)
