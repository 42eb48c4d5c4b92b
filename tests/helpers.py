"""Builders for small hand-made inputs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from caskflow.schemas import RAW_SCHEMAS, SUMMARY
from caskflow.sources.tables import ProcurementTables


def _coerce(value, field):
    if value is None:
        return None
    if field.dataType.typeName() == "decimal":
        return Decimal(str(value))
    return value


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Rows of a raw table; columns not given are null."""
    schema = RAW_SCHEMAS[table]
    data = [tuple(_coerce(r.get(f.name), f) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark, prices=(), purchases=(), sales=(), invoices=()) -> ProcurementTables:
    return ProcurementTables(
        purchases=frame(spark, "purchases", list(purchases)),
        purchase_prices=frame(spark, "purchase_prices", list(prices)),
        retail_sales=frame(spark, "retail_sales", list(sales)),
        vendor_invoice=frame(spark, "vendor_invoice", list(invoices)),
    )


def summary_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A typed summary; numeric columns not given are 0, text columns null."""
    data = []
    for r in rows:
        values = []
        for f in SUMMARY.fields:
            v = r.get(f.name)
            if v is None and f.name not in ("VendorName", "Description"):
                v = 0
            values.append(_coerce(v, f))
        data.append(tuple(values))
    return spark.createDataFrame(data, SUMMARY)
