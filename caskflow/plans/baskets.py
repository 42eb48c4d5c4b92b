"""Brands that share purchase orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def brands_ordered_together(purchases: DataFrame, least: int = 5, deviations: float = 1.645) -> DataFrame:
    """Pairs of brands on at least ``least`` common orders of a vendor, and on more than
    chance would give: expected + ``deviations`` * sqrt(expected).

    Brands on fewer orders are left out before pairing. A vendor's ``least - 1`` largest
    orders pair nothing: a pair needs one more order than these, so the others name every
    pair, and a bit per large order on each brand tells how many of these it shares. So a huge
    order costs no more than its lines, and still counts in full."""
    order = ["VendorNumber", "PONumber"]
    lines = purchases.select(*order, "Brand").distinct()
    sizes = lines.groupBy(*order).agg(F.count(F.lit(1)).alias("brands"))
    by_size = Window.partitionBy("VendorNumber").orderBy(F.desc("brands"), "PONumber")
    largest = sizes.withColumn("place", F.row_number().over(by_size)).where(F.col("place") < least)
    marked = lines.join(largest.drop("brands"), order, "left")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place") - 1)
    brands = (
        marked.groupBy("VendorNumber", "Brand")
        .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum(bit), F.lit(0)).alias("large"))
        .where(F.col("orders") >= least)
    )
    smaller = marked.where(F.col("place").isNull()).drop("place").join(brands, ["VendorNumber", "Brand"])
    others = smaller.select(*order, *[F.col(c).alias(f"other_{c}") for c in ("Brand", "orders", "large")])
    facts = ["orders", "large", "other_orders", "other_large"]
    pairs = (
        smaller.join(others, order)
        .where(F.col("Brand") < F.col("other_Brand"))
        .groupBy("VendorNumber", "Brand", F.col("other_Brand").alias("OtherBrand"), *facts)
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    together = F.col("shared") + F.bit_count(F.col("large").bitwiseAND(F.col("other_large")))
    expected = F.col("orders").cast("double") * F.col("other_orders") / F.col("all_orders")
    return (
        pairs.join(sizes.groupBy("VendorNumber").agg(F.count(F.lit(1)).alias("all_orders")), "VendorNumber")
        .select("VendorNumber", "Brand", "OtherBrand", together.alias("together"), expected.alias("expected"))
        .where((F.col("together") >= least) & (F.col("together") > F.col("expected") + deviations * F.sqrt("expected")))
        .withColumn("lift", F.col("together") / F.col("expected"))
    )
