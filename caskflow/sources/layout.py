"""Clustered copies of the raw tables.

Each table is written bucketed and sorted by its join key, so a later summary build
that reads the copies joins and aggregates purchases, prices and sales on
(vendor, brand) without a shuffle, and filters on a vendor read few files.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.sources.tables import TABLE_NAMES, ProcurementTables

ROWS_PER_BUCKET = 5_000_000
WRITERS = 4  # tasks that share a bucket

JOIN_KEYS = {
    "purchases": ["VendorNumber", "Brand"],
    "purchase_prices": ["VendorNumber", "Brand"],
    "retail_sales": ["VendorNo", "Brand"],
    "vendor_invoice": ["VendorNumber"],
}


def write_clustered(
    spark: SparkSession,
    tables: ProcurementTables,
    location: str,
    table_prefix: str,
    num_buckets: int | None = None,
) -> dict[str, str]:
    """Write each table bucketed and sorted by its join key as an external catalog
    table ``{table_prefix}{name}`` stored at ``{location}/{name}``. Refuses to replace
    an existing table. Returns the catalog names.

    All tables have the same number of buckets, so that they join without a shuffle: by
    default one for each :data:`ROWS_PER_BUCKET` rows of the largest table. Rows are dealt by
    bucket first, and a bucket's rows over :data:`WRITERS` tasks, so a bucket has few files and
    a large vendor's rows aren't all written by one task."""
    if num_buckets is None:
        largest = max(df.count() for df in tables.by_name().values())
        num_buckets = max(8, math.ceil(largest / ROWS_PER_BUCKET))
    names = {}
    for name in TABLE_NAMES:
        keys = JOIN_KEYS[name]
        df: DataFrame = getattr(tables, name)
        target = f"{table_prefix}{name}"
        bucket = F.pmod(F.hash(*keys), F.lit(num_buckets))
        writer = F.pmod(F.xxhash64(*df.columns), F.lit(WRITERS))
        (
            df.repartition(num_buckets * WRITERS, bucket, writer)
            .write.mode("errorifexists")
            .format("parquet")
            .bucketBy(num_buckets, *keys)
            .sortBy(*keys)
            .option("path", f"{location}/{name}")
            .saveAsTable(target)
        )
        names[name] = target
    return names


def clustered_row_counts(
    spark: SparkSession, names: dict[str, str], tables: ProcurementTables
) -> DataFrame:
    """(table, rows) read back from the clustered copies; fails where a copy has more or
    fewer rows than its source."""
    count = F.count(F.lit(1)).alias("rows")
    parts = []
    for name, full in names.items():
        source = getattr(tables, name).agg(count).scalar()
        differs = F.raise_error(F.lit(f"the clustered copy of {name} differs from its source in rows"))
        rows = F.when(F.col("rows") == source, F.col("rows")).otherwise(differs.cast("long"))
        parts.append(spark.table(full).agg(count).select(F.lit(name).alias("table"), rows.alias("rows")))
    return reduce(DataFrame.unionByName, parts)
