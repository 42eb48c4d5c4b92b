"""Batched transfer of tables to and from a relational database over JDBC.

The caller supplies the URL, the driver class and credentials. Writes go out from every
task in batches of ``batch_size`` rows; reads split the source table into
``num_partitions`` ranges of a numeric column so that tasks fetch in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "errorifexists",
    batch_size: int = 100_000,
    num_partitions: int | None = None,
) -> None:
    """Write ``df`` to ``table``; ``num_partitions`` caps concurrent connections."""
    out = df.coalesce(num_partitions) if num_partitions else df
    options = {"batchsize": str(batch_size), **(properties or {})}
    out.write.mode(mode).jdbc(url, table, properties=options)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table``; with ``partition_column`` the read is split into ranges between
    the column's minimum and maximum, which are fetched first with one small query."""
    options = {"fetchsize": str(fetch_size), **(properties or {})}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=options)
    bounds = spark.read.jdbc(
        url,
        f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
        properties=options,
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=options)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions,
        properties=options,
    )


def copy_tables_out(
    tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None, batch_size: int = 100_000
) -> None:
    """Write every table of ``tables`` to the database under its own name."""
    for name, df in tables.items():
        write_table(df, url, name, properties, batch_size=batch_size)


def round_trip_counts(
    spark: SparkSession, tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """(table, rows) read back from the database for each copied table."""
    parts = [
        read_table(spark, url, name, properties).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows"
        )
        for name in tables
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
