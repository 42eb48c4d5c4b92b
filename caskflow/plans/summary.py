"""The vendor-by-brand summary and its building blocks.

Two summaries exist:

- :func:`vendor_summary` is the stored table: purchases matched to the price list on
  vendor and brand, sales and freight attached, cleaned, with four KPIs in decimal(15,4).
- :func:`vendor_summary_paid` is the exploration variant: priced lines only, prices
  matched on brand alone, text whitespace collapsed, ratios as unguarded doubles.

Both aggregate before they join. Purchase lines are first summed per vendor, name,
description and brand (a map-side partial aggregate removes most rows before any
shuffle), then matched to the price list, then summed again per listed price; this gives
the same totals as joining raw lines first, because a price row that occurs twice
doubles the same sums either way. Text group keys ignore trailing spaces, as the source
database compares them, and show the spelling without them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.functions.numeric import exact_ratio, to_money, unguarded_ratio
from caskflow.functions.text import (
    collapse_whitespace,
    parse_plain_number,
    strip_whitespace,
    text_key,
)
from caskflow.schemas import MONEY_SUM, SUMMARY_COLUMNS
from caskflow.sources.tables import ProcurementTables

_PURCHASE_LINE_KEYS = ["VendorNumber", "VendorName", "Description", "Brand"]


def _line_groups(purchases: DataFrame, extra_keys: list[str] = ()) -> DataFrame:
    """Purchase lines summed per vendor, name, description and brand (+ extra keys)."""
    return purchases.groupBy(
        "VendorNumber",
        text_key("VendorName").alias("VendorName"),
        text_key("Description").alias("Description"),
        "Brand",
        *extra_keys,
    ).agg(
        F.sum("Quantity").alias("Quantity"),
        F.sum("Dollars").alias("Dollars"),
    )


def purchase_summary(purchases: DataFrame, purchase_prices: DataFrame) -> DataFrame:
    """Purchase totals per vendor, name, description, brand and listed price.

    Lines join price-list rows of the same vendor and brand; unlisted lines drop and a
    pair listed twice counts twice.
    """
    prices = purchase_prices.select(
        "VendorNumber",
        "Brand",
        F.col("Price").alias("ActualPrice"),
        "PurchasePrice",
        text_key("Volume").alias("Volume"),
    )
    matched = _line_groups(purchases).join(prices, ["VendorNumber", "Brand"], "inner")
    return matched.groupBy(
        "VendorNumber",
        "VendorName",
        "Description",
        "Brand",
        "ActualPrice",
        "PurchasePrice",
        "Volume",
    ).agg(
        F.sum("Quantity").alias("TotalPurchaseQuantity"),
        F.sum("Dollars").cast(MONEY_SUM).alias("TotalPurchaseDollars"),
    )


def _brand_matched_lines(purchases: DataFrame, purchase_prices: DataFrame) -> DataFrame:
    """Priced lines (PurchasePrice > 0), summed, joined to every listing of their brand."""
    lines = _line_groups(purchases.where(F.col("PurchasePrice") > 0), ["PurchasePrice"])
    prices = purchase_prices.select(
        "Brand", F.col("Price").alias("ActualPrice"), text_key("Volume").alias("Volume")
    )
    return lines.join(prices, "Brand", "inner")


def purchase_summary_paid(purchases: DataFrame, purchase_prices: DataFrame) -> DataFrame:
    """Purchase totals over priced lines, prices matched by brand alone, keyed on each
    line's own purchase price. A brand listed twice doubles its lines."""
    return _brand_matched_lines(purchases, purchase_prices).groupBy(
        "VendorNumber",
        "VendorName",
        "Description",
        "Brand",
        "PurchasePrice",
        "ActualPrice",
        "Volume",
    ).agg(
        F.sum("Quantity").alias("TotalPurchaseQuantity"),
        F.sum("Dollars").cast(MONEY_SUM).alias("TotalPurchaseDollars"),
    )


def purchase_groups_for_ranking(purchases: DataFrame, purchase_prices: DataFrame) -> DataFrame:
    """Priced purchase groups matched by brand, without the description key."""
    return _brand_matched_lines(purchases, purchase_prices).groupBy(
        "VendorNumber", "VendorName", "Brand", "PurchasePrice", "Volume", "ActualPrice"
    ).agg(
        F.sum("Quantity").alias("TotalQuantity"),
        F.sum("Dollars").cast(MONEY_SUM).alias("TotalPurchasePrice"),
    )


def sales_summary(retail_sales: DataFrame) -> DataFrame:
    """Sales totals per vendor number, vendor name (trailing spaces ignored) and brand.

    TotalSalesPrice is a sum of unit prices, not revenue."""
    return retail_sales.groupBy(
        "VendorNo", text_key("VendorName").alias("VendorName"), "Brand"
    ).agg(
        F.sum("SalesQuantity").alias("TotalSalesQuantity"),
        F.sum("ExciseTax").alias("TotalExciseTax"),
        F.sum("SalesPrice").alias("TotalSalesPrice"),
        F.sum("SalesDollars").alias("TotalSalesDollars"),
    )


def sales_by_vendor_brand(retail_sales: DataFrame) -> DataFrame:
    """Sales totals per vendor number and brand, vendor names ignored."""
    return retail_sales.groupBy("VendorNo", "Brand").agg(
        F.sum("SalesPrice").alias("TotalSalesPrice"),
        F.sum("SalesQuantity").alias("TotalSalesQuantity"),
        F.sum("ExciseTax").alias("TotalExciseTax"),
        F.sum("SalesDollars").alias("TotalSales"),
    )


def freight_summary(vendor_invoice: DataFrame) -> DataFrame:
    """Total freight billed per vendor; repeated invoice rows count each time."""
    return vendor_invoice.groupBy("VendorNumber").agg(F.sum("Freight").alias("Freight"))


def _attach_sales(purchase_groups: DataFrame, sales_groups: DataFrame) -> DataFrame:
    """Pair each purchase group with every sales group of the same vendor and brand,
    or with none."""
    sales = sales_groups.select(
        F.col("VendorNo").alias("_sv"),
        F.col("Brand").alias("_sb"),
        "TotalSalesQuantity",
        "TotalExciseTax",
        "TotalSalesPrice",
        "TotalSalesDollars",
    )
    return purchase_groups.join(
        sales,
        (purchase_groups["VendorNumber"] == sales["_sv"])
        & (purchase_groups["Brand"] == sales["_sb"]),
        "left",
    )


def _attach_freight(rows: DataFrame, freight: DataFrame) -> DataFrame:
    """Repeat each vendor's whole freight on every row of that vendor."""
    charges = freight.select(
        F.col("VendorNumber").alias("_fv"), F.col("Freight").alias("TotalAdditionalCharges")
    )
    return rows.join(charges, rows["VendorNumber"] == charges["_fv"], "left")


_JOINED_COLUMNS = [
    "VendorNumber",
    "VendorName",
    "Description",
    "Brand",
    "PurchasePrice",
    "ActualPrice",
    "Volume",
    "TotalPurchaseQuantity",
    "TotalPurchaseDollars",
    "TotalSalesQuantity",
    "TotalSalesDollars",
    "TotalExciseTax",
    "TotalAdditionalCharges",
    "TotalSalesPrice",
]


def combine_summary_parts(
    purchase_groups: DataFrame, sales_groups: DataFrame, freight: DataFrame
) -> DataFrame:
    """The summary's rows after its joins, before any cleaning.

    ``purchase_groups`` has :func:`purchase_summary`'s columns, ``sales_groups``
    :func:`sales_summary`'s and ``freight`` :func:`freight_summary`'s.
    """
    with_sales = _attach_sales(purchase_groups, sales_groups)
    return _attach_freight(with_sales, freight).select(*_JOINED_COLUMNS)


def summary_joined(tables: ProcurementTables) -> DataFrame:
    """The summary's rows after its joins and before any filling, dedupe or trimming."""
    return combine_summary_parts(
        purchase_summary(tables.purchases, tables.purchase_prices),
        sales_summary(tables.retail_sales),
        freight_summary(tables.vendor_invoice),
    )


def build_summary(
    purchase_groups: DataFrame, sales_groups: DataFrame, freight: DataFrame
) -> DataFrame:
    """Join the three parts and clean them into the typed 18-column summary.

    Numeric nulls become 0, whole-row repeats drop, text loses outer whitespace,
    Volume is parsed and the four KPIs are added. Freight depends on the vendor alone,
    so rows equal in every other column also agree on freight: repeats are dropped
    before the freight join. The dedupe then reuses the (vendor, brand) clustering of
    the sales join, and the join on vendor alone, where one vendor can hold a large
    share of rows, is left free for adaptive execution to split.
    """
    with_sales = _attach_sales(purchase_groups, sales_groups)
    money = ["PurchasePrice", "ActualPrice", "TotalPurchaseDollars", "TotalSalesDollars",
             "TotalExciseTax", "TotalSalesPrice"]
    counts = ["TotalPurchaseQuantity", "TotalSalesQuantity"]
    zero = F.lit(0)
    filled = with_sales.select(
        "VendorNumber",
        "VendorName",
        "Description",
        "Brand",
        "Volume",
        *[F.coalesce(F.col(c), zero).cast(MONEY_SUM).alias(c) for c in money],
        *[F.coalesce(F.col(c), zero).cast("long").alias(c) for c in counts],
    )
    unique = _attach_freight(filled.distinct(), freight)
    sales = F.col("TotalSalesDollars")
    bought = F.col("TotalPurchaseDollars")
    profit = sales - bought
    typed = unique.select(
        "VendorNumber",
        strip_whitespace("VendorName").alias("VendorName"),
        strip_whitespace("Description").alias("Description"),
        "Brand",
        to_money("PurchasePrice").alias("PurchasePrice"),
        to_money("ActualPrice").alias("ActualPrice"),
        to_money(F.coalesce(parse_plain_number("Volume"), zero)).alias("Volume"),
        "TotalPurchaseQuantity",
        to_money(bought).alias("TotalPurchaseDollars"),
        "TotalSalesQuantity",
        to_money(sales).alias("TotalSalesDollars"),
        to_money("TotalExciseTax").alias("TotalExciseTax"),
        to_money(F.coalesce("TotalAdditionalCharges", zero)).alias("TotalAdditionalCharges"),
        to_money("TotalSalesPrice").alias("TotalSalesPrice"),
        to_money(profit).alias("GrossProfit"),
        to_money(exact_ratio(profit * 100, sales)).alias("ProfitMargin"),
        to_money(exact_ratio("TotalSalesQuantity", "TotalPurchaseQuantity")).alias("StockTurnOver"),
        to_money(exact_ratio(sales, bought)).alias("SalesToPurchaseRatio"),
    )
    return typed.select(*SUMMARY_COLUMNS)


def vendor_summary(tables: ProcurementTables) -> DataFrame:
    """The stored vendor-by-brand summary: 18 typed columns, key (VendorNumber, Brand)."""
    return build_summary(
        purchase_summary(tables.purchases, tables.purchase_prices),
        sales_summary(tables.retail_sales),
        freight_summary(tables.vendor_invoice),
    )


def profitable_rows(summary: DataFrame) -> DataFrame:
    """Summary rows that made a profit on units actually sold: the base of the
    business questions."""
    return summary.where(
        (F.col("GrossProfit") > 0)
        & (F.col("ProfitMargin") > 0)
        & (F.col("TotalSalesQuantity") > 0)
    )


def vendor_summary_paid(tables: ProcurementTables) -> DataFrame:
    """The exploration variant of the summary (priced lines, brand-only price match,
    collapsed whitespace, unguarded double ratios, repeated rows kept)."""
    purchases = purchase_summary_paid(tables.purchases, tables.purchase_prices)
    sales = sales_by_vendor_brand(tables.retail_sales).select(
        F.col("VendorNo").alias("_sv"),
        F.col("Brand").alias("_sb"),
        "TotalSalesQuantity",
        "TotalExciseTax",
        "TotalSalesPrice",
        F.col("TotalSales").alias("TotalSalesDollars"),
    )
    freight = freight_summary(tables.vendor_invoice).select(
        F.col("VendorNumber").alias("_fv"), F.col("Freight").alias("TotalAdditionalCharges")
    )
    joined = purchases.join(
        sales,
        (purchases["VendorNumber"] == sales["_sv"]) & (purchases["Brand"] == sales["_sb"]),
        "left",
    )
    joined = joined.join(freight, joined["VendorNumber"] == freight["_fv"], "left")
    zero = F.lit(0)
    money_sum = [
        "TotalPurchaseDollars",
        "TotalSalesDollars",
        "TotalExciseTax",
        "TotalAdditionalCharges",
        "TotalSalesPrice",
    ]
    filled = joined.select(
        F.coalesce("VendorNumber", zero).alias("VendorNumber"),
        collapse_whitespace("VendorName").alias("VendorName"),
        collapse_whitespace("Description").alias("Description"),
        F.coalesce("Brand", zero).alias("Brand"),
        F.coalesce("PurchasePrice", zero).cast("decimal(15,4)").alias("PurchasePrice"),
        F.coalesce("ActualPrice", zero).cast("decimal(15,4)").alias("ActualPrice"),
        F.coalesce(parse_plain_number("Volume", "double"), F.lit(0.0)).alias("Volume"),
        F.coalesce("TotalPurchaseQuantity", zero).cast("long").alias("TotalPurchaseQuantity"),
        F.coalesce("TotalSalesQuantity", zero).cast("long").alias("TotalSalesQuantity"),
        *[F.coalesce(c, zero).cast(MONEY_SUM).alias(c) for c in money_sum],
    )
    profit = (F.col("TotalSalesDollars") - F.col("TotalPurchaseDollars")).cast(MONEY_SUM)
    return filled.select(
        "VendorNumber",
        "VendorName",
        "Description",
        "Brand",
        "PurchasePrice",
        "ActualPrice",
        "Volume",
        "TotalPurchaseQuantity",
        "TotalPurchaseDollars",
        "TotalSalesQuantity",
        "TotalSalesDollars",
        "TotalExciseTax",
        "TotalAdditionalCharges",
        "TotalSalesPrice",
        profit.alias("GrossProfit"),
        (unguarded_ratio(profit, "TotalSalesDollars") * 100).alias("ProfitMargin"),
        unguarded_ratio("TotalSalesQuantity", "TotalPurchaseQuantity").alias("StockTurnOver"),
        unguarded_ratio("TotalSalesDollars", "TotalPurchaseDollars").alias("SalesToPurchaseRatio"),
    )
