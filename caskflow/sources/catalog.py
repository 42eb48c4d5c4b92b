"""Listings of stored tables: row counts and columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count (repeats and nulls included).

    Counting a Parquet table reads only the row counts in the file footers."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def table_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: table, 1-based position, name and Spark SQL
    type in lower case. Only schemas are read."""
    rows = [
        (name, i + 1, f.name, f.dataType.simpleString().lower())
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, "table string, position int, column string, type string")


def create_table(df: DataFrame, location: str) -> None:
    """Create a Parquet table at ``location``; refuses to replace an existing one."""
    df.write.mode("errorifexists").parquet(location)


def append_table(spark: SparkSession, df: DataFrame, location: str) -> None:
    """Append rows to the table at ``location``, matching columns by name and casting
    to the stored types. Columns the table lacks are an error."""
    stored = spark.read.parquet(location).schema
    missing = [c for c in df.columns if c not in stored.fieldNames()]
    if missing:
        raise ValueError(f"columns not in the stored table: {missing}")
    aligned = df.select(
        *[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in stored.fields
        ]
    )
    aligned.write.mode("append").parquet(location)
