"""Schemas of the raw procurement tables and of the vendor-by-brand summary."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 4)
MONEY_SUM = T.DecimalType(25, 4)

PURCHASE_PRICES = T.StructType(
    [
        T.StructField("Brand", T.LongType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Price", MONEY),
        T.StructField("Size", T.StringType()),
        T.StructField("Volume", T.StringType()),
        T.StructField("Classification", T.LongType()),
        T.StructField("PurchasePrice", MONEY),
        T.StructField("VendorNumber", T.LongType()),
        T.StructField("VendorName", T.StringType()),
    ]
)

PURCHASES = T.StructType(
    [
        T.StructField("InventoryId", T.StringType()),
        T.StructField("Store", T.LongType()),
        T.StructField("Brand", T.LongType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Size", T.StringType()),
        T.StructField("VendorNumber", T.LongType()),
        T.StructField("VendorName", T.StringType()),
        T.StructField("PONumber", T.LongType()),
        T.StructField("PODate", T.DateType()),
        T.StructField("ReceivingDate", T.DateType()),
        T.StructField("InvoiceDate", T.DateType()),
        T.StructField("PayDate", T.DateType()),
        T.StructField("PurchasePrice", MONEY),
        T.StructField("Quantity", T.LongType()),
        T.StructField("Dollars", MONEY),
        T.StructField("Classification", T.LongType()),
    ]
)

RETAIL_SALES = T.StructType(
    [
        T.StructField("InventoryId", T.StringType()),
        T.StructField("Store", T.LongType()),
        T.StructField("Brand", T.LongType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Size", T.StringType()),
        T.StructField("SalesQuantity", T.LongType()),
        T.StructField("SalesDollars", MONEY),
        T.StructField("SalesPrice", MONEY),
        T.StructField("SalesDate", T.DateType()),
        T.StructField("Classification", T.LongType()),
        T.StructField("ExciseTax", MONEY),
        T.StructField("VendorNo", T.LongType()),
        T.StructField("VendorName", T.StringType()),
    ]
)

VENDOR_INVOICE = T.StructType(
    [
        T.StructField("VendorNumber", T.LongType()),
        T.StructField("VendorName", T.StringType()),
        T.StructField("InvoiceDate", T.DateType()),
        T.StructField("PONumber", T.LongType()),
        T.StructField("PODate", T.DateType()),
        T.StructField("PayDate", T.DateType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("Dollars", MONEY),
        T.StructField("Freight", MONEY),
        T.StructField("Approval", T.StringType()),
    ]
)

RAW_SCHEMAS = {
    "purchase_prices": PURCHASE_PRICES,
    "purchases": PURCHASES,
    "retail_sales": RETAIL_SALES,
    "vendor_invoice": VENDOR_INVOICE,
}

# The stored summary, in table order. Its key is (VendorNumber, Brand).
SUMMARY = T.StructType(
    [
        T.StructField("VendorNumber", T.LongType()),
        T.StructField("VendorName", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Brand", T.LongType()),
        T.StructField("PurchasePrice", MONEY),
        T.StructField("ActualPrice", MONEY),
        T.StructField("Volume", MONEY),
        T.StructField("TotalPurchaseQuantity", T.LongType()),
        T.StructField("TotalPurchaseDollars", MONEY),
        T.StructField("TotalSalesQuantity", T.LongType()),
        T.StructField("TotalSalesDollars", MONEY),
        T.StructField("TotalExciseTax", MONEY),
        T.StructField("TotalAdditionalCharges", MONEY),
        T.StructField("TotalSalesPrice", MONEY),
        T.StructField("GrossProfit", MONEY),
        T.StructField("ProfitMargin", MONEY),
        T.StructField("StockTurnOver", MONEY),
        T.StructField("SalesToPurchaseRatio", MONEY),
    ]
)

SUMMARY_COLUMNS = [f.name for f in SUMMARY.fields]
SUMMARY_TEXT_COLUMNS = ["VendorName", "Description"]
SUMMARY_NUMERIC_COLUMNS = [c for c in SUMMARY_COLUMNS if c not in SUMMARY_TEXT_COLUMNS]
SUMMARY_KEY = ["VendorNumber", "Brand"]

# Width of the stored summary's text columns.
TEXT_WIDTH = 255
