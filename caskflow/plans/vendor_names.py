"""Vendors that seem to be stored under two numbers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.functions.text import collapse_whitespace
from caskflow.sources.tables import ProcurementTables


def vendor_names(tables: ProcurementTables) -> DataFrame:
    """Each vendor number's most frequent name over all tables, in lower case with plain
    single spaces; of equally frequent names, the first by character codes. Rows are counted
    by spelling first, so each spelling is cleaned once."""
    found = []
    for name, df in tables.by_name().items():
        number = "VendorNo" if name == "retail_sales" else "VendorNumber"
        found.append(df.groupBy(F.col(number).alias("VendorNumber"), "VendorName").agg(F.count(F.lit(1)).alias("rows")))
    spellings = reduce(DataFrame.unionByName, found).where("VendorNumber IS NOT NULL AND VendorName IS NOT NULL")
    names = (
        spellings.groupBy("VendorNumber", collapse_whitespace(F.lower("VendorName")).alias("name"))
        .agg(F.sum("rows").alias("rows"))
        .where("name <> ''")
    )
    best = F.min(F.struct((-F.col("rows")).alias("rows"), "name"))
    return names.groupBy("VendorNumber").agg(best.getField("name").alias("VendorName"))


def same_vendor_under_two_numbers(tables: ProcurementTables, percent: int = 70) -> DataFrame:
    """Pairs of vendor numbers whose names share at least ``percent`` of their distinct
    pieces of three characters (a shorter name is one piece).

    Names meet on their rarest pieces only: two names that are similar enough share one of
    the first n - percent * n + 1 of their n pieces, rarest first. So common pieces such as
    those of "wine" compare no names, and no pair is missed."""
    starts = F.sequence(F.lit(1), F.greatest(F.length("VendorName") - 2, F.lit(1)))
    pieces = F.array_distinct(F.transform(starts, lambda i: F.substring(F.col("VendorName"), i, F.lit(3))))
    names = vendor_names(tables).withColumn("pieces", pieces)
    each = names.select("VendorNumber", F.explode("pieces").alias("piece"))
    ranked = each.join(each.groupBy("piece").agg(F.count(F.lit(1)).alias("names")), "piece")
    needed = F.ceil(percent * F.size("rare") / 100)
    rare = (
        ranked.groupBy("VendorNumber")
        .agg(F.array_sort(F.collect_list(F.struct("names", "piece"))).alias("rare"))
        .select("VendorNumber", F.explode(F.slice("rare", F.lit(1), (F.size("rare") - needed + 1).cast("int"))).alias("rare"))
        .select("VendorNumber", "rare.piece")
    )
    other = [F.col("VendorNumber").alias("OtherVendorNumber")]
    pairs = (
        rare.join(rare.select(*other, "piece"), "piece")
        .where(F.col("VendorNumber") < F.col("OtherVendorNumber"))
        .select("VendorNumber", "OtherVendorNumber")
        .distinct()
    )
    others = names.select(*other, F.col("VendorName").alias("OtherVendorName"), F.col("pieces").alias("other_pieces"))
    shared = F.size(F.array_intersect("pieces", "other_pieces"))
    return (
        pairs.join(names, "VendorNumber")
        .join(others, "OtherVendorNumber")
        .withColumn("shared", shared)
        .withColumn("all", F.size("pieces") + F.size("other_pieces") - F.col("shared"))
        .where(100 * F.col("shared") >= percent * F.col("all"))
        .select(
            "VendorNumber", "OtherVendorNumber", (F.col("shared") / F.col("all")).alias("similarity"),
            "VendorName", "OtherVendorName",
        )
    )
