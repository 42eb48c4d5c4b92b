"""Access to the four raw procurement tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("purchases", "purchase_prices", "retail_sales", "vendor_invoice")


@dataclass(frozen=True)
class ProcurementTables:
    """The raw inputs of every summary build and report."""

    purchases: DataFrame
    purchase_prices: DataFrame
    retail_sales: DataFrame
    vendor_invoice: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables (``NAME.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def load_tables(spark: SparkSession, folder: str) -> ProcurementTables:
    """Read the four raw tables stored as Parquet in ``folder``."""
    return ProcurementTables(**{name: read_table(spark, folder, name) for name in TABLE_NAMES})


def load_catalog_tables(spark: SparkSession, names: dict[str, str]) -> ProcurementTables:
    """Read the four raw tables from the catalog, e.g. bucketed copies."""
    return ProcurementTables(**{name: spark.table(names[name]) for name in TABLE_NAMES})
