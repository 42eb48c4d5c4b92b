"""Keep the stored vendor-by-brand summary current as batches of the four raw tables
arrive, merging changed keys instead of rebuilding.

Every summary figure is a sum, so each input is kept as an additive state table:

- ``lines``   purchase sums per (VendorNumber, VendorName, Description, Brand)
- ``prices``  price-list multiplicity per (VendorNumber, Brand, price, cost, Volume)
- ``sales``   sales sums per (VendorNo, VendorName, Brand)
- ``freight`` freight per VendorNumber

A batch is summed, added to the state tables, and only the (VendorNumber, Brand) pairs
it touches (plus every pair of a vendor whose freight changed) are recomputed with the
same join and cleaning code as the full build. The result equals a full build over all
rows, whatever the batch sizes.

State tables and the summary are stored in hash buckets of the vendor number, and a
batch rewrites only the buckets of the vendors it touches. Layout under a root
folder; nothing is rewritten in place or deleted::

    ROOT/PART/bNNNNNN-ATTEMPT/bucket=K/   PART in lines, prices, sales, freight, summary
    ROOT/manifest/bNNNNNN-ATTEMPT/        (part, bucket, version, rows, key_violations)
    ROOT/log/                             one row per applied batch

The manifest of a batch names, for every bucket, the version folder that holds its
current rows. A batch counts as applied only once its log row exists; a stop before
that leaves unreferenced folders behind, and the batch is applied again on restart
under a new attempt, never twice.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from caskflow.functions.text import text_key
from caskflow.plans.summary import build_summary
from caskflow.schemas import MONEY_SUM, SUMMARY, SUMMARY_KEY
from caskflow.sources.tables import ProcurementTables

LOG_SCHEMA = "batch int, attempt string, rows bigint, key_violations bigint, seconds double"

PART_KEYS = {
    "lines": ["VendorNumber", "VendorName", "Description", "Brand"],
    "prices": ["VendorNumber", "Brand", "ActualPrice", "PurchasePrice", "Volume"],
    "sales": ["VendorNo", "VendorName", "Brand"],
    "freight": ["VendorNumber"],
}


def batch_parts(batch: ProcurementTables) -> dict[str, DataFrame]:
    """Sum one batch of raw rows into the shape of the state tables."""
    return {
        "lines": batch.purchases.groupBy(
            "VendorNumber",
            text_key("VendorName").alias("VendorName"),
            text_key("Description").alias("Description"),
            "Brand",
        ).agg(F.sum("Quantity").alias("Quantity"), F.sum("Dollars").alias("Dollars")),
        "prices": batch.purchase_prices.groupBy(
            "VendorNumber",
            "Brand",
            F.col("Price").alias("ActualPrice"),
            "PurchasePrice",
            text_key("Volume").alias("Volume"),
        ).agg(F.count(F.lit(1)).alias("listings")),
        "sales": batch.retail_sales.groupBy(
            "VendorNo", text_key("VendorName").alias("VendorName"), "Brand"
        ).agg(
            F.sum("SalesQuantity").alias("TotalSalesQuantity"),
            F.sum("ExciseTax").alias("TotalExciseTax"),
            F.sum("SalesPrice").alias("TotalSalesPrice"),
            F.sum("SalesDollars").alias("TotalSalesDollars"),
        ),
        "freight": batch.vendor_invoice.groupBy("VendorNumber").agg(
            F.sum("Freight").alias("Freight")
        ),
    }


def _merge(state: DataFrame | None, part: DataFrame, keys: list[str]) -> DataFrame:
    """Add a batch's sums to a state table. Summing partial sums keeps SQL's null rule:
    a total is null only when every contribution was null."""
    if state is None:
        return part
    values = [c for c in part.columns if c not in keys]
    both = state.select(*part.columns).unionByName(part)
    return both.groupBy(*keys).agg(
        *[F.sum(c).cast(part.schema[c].dataType).alias(c) for c in values]
    )


def _touched_pairs(parts: dict[str, DataFrame], lines_state: DataFrame) -> DataFrame:
    """(VendorNumber, Brand) pairs whose summary rows may change in this batch."""
    pairs = (
        parts["lines"].select("VendorNumber", "Brand")
        .unionByName(parts["prices"].select("VendorNumber", "Brand"))
        .unionByName(parts["sales"].select(F.col("VendorNo").alias("VendorNumber"), "Brand"))
    )
    vendors = parts["freight"].select(F.col("VendorNumber").alias("_fv"))
    freight_pairs = lines_state.join(
        vendors, lines_state["VendorNumber"] == vendors["_fv"], "left_semi"
    ).select("VendorNumber", "Brand")
    return pairs.unionByName(freight_pairs).where(
        F.col("VendorNumber").isNotNull() & F.col("Brand").isNotNull()
    ).distinct()


def recompute_pairs(state: dict[str, DataFrame], pairs: DataFrame) -> DataFrame:
    """Summary rows of the given (VendorNumber, Brand) pairs from the state tables."""
    lines = state["lines"].join(pairs, ["VendorNumber", "Brand"], "left_semi")
    prices = state["prices"].join(pairs, ["VendorNumber", "Brand"], "left_semi")
    matched = lines.join(prices, ["VendorNumber", "Brand"], "inner")
    purchase_groups = matched.groupBy(
        "VendorNumber", "VendorName", "Description", "Brand", "ActualPrice", "PurchasePrice", "Volume"
    ).agg(
        F.sum(F.col("Quantity") * F.col("listings")).cast("long").alias("TotalPurchaseQuantity"),
        F.sum(F.col("Dollars") * F.col("listings")).cast(MONEY_SUM).alias("TotalPurchaseDollars"),
    )
    sales_pairs = pairs.select(F.col("VendorNumber").alias("VendorNo"), "Brand")
    sales = state["sales"].join(sales_pairs, ["VendorNo", "Brand"], "left_semi")
    vendors = pairs.select("VendorNumber").distinct()
    freight = state["freight"].join(vendors, "VendorNumber", "left_semi")
    return build_summary(purchase_groups, sales, freight)


MANIFEST_SCHEMA = "part string, bucket int, version string, rows bigint, key_violations bigint"


def vendor_bucket(column: str, buckets: int):
    """Hash bucket of a vendor number (null vendors share one bucket)."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


class SummaryUpkeep:
    """Applies batches to a stored summary rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log")
        except AnalysisException:
            return None

    def last_applied(self) -> tuple[int, str] | None:
        """(batch, attempt) of the newest applied batch, or None."""
        log = self._log()
        if log is None:
            return None
        row = log.agg(F.max_by(F.struct("batch", "attempt"), "batch").alias("b")).first()
        if row is None or row["b"] is None:
            return None
        return row["b"]["batch"], row["b"]["attempt"]

    def _manifest(self) -> DataFrame:
        last = self.last_applied()
        if last is None:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(
            f"{self.root}/manifest/b{last[0]:06d}-{last[1]}"
        )

    def _paths(self, manifest: list, part: str, buckets: set[int] | None = None) -> list[str]:
        return [
            f"{self.root}/{part}/{m.version}/bucket={m.bucket}"
            for m in manifest
            if m.part == part and (buckets is None or m.bucket in buckets)
        ]

    def _read(self, manifest: list, part: str, schema, buckets: set[int] | None = None) -> DataFrame:
        paths = self._paths(manifest, part, buckets)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _read_version(self, part: str, version: str, schema) -> DataFrame:
        """What one batch wrote of a part. A batch without rows for it leaves an empty folder,
        from which no schema can be inferred."""
        return self.spark.read.schema(schema).parquet(f"{self.root}/{part}/{version}")

    def summary(self) -> DataFrame:
        """The current stored summary (empty before the first batch)."""
        return self._read(self._manifest().collect(), "summary", SUMMARY)

    def apply(self, batch_id: int, batch: ProcurementTables) -> bool:
        """Apply batch ``batch_id`` unless it is already applied. Batches must be
        applied in order 0, 1, 2, ...; returns True when the batch was applied now."""
        start = time.monotonic()
        last = self.last_applied()
        done = -1 if last is None else last[0]
        if batch_id <= done:
            return False
        if batch_id != done + 1:
            raise ValueError(f"batch {batch_id} arrives before batch {done + 1}")
        version = f"b{batch_id:06d}-{uuid.uuid4().hex[:12]}"
        # One row per bucket and part: at most buckets x 5 rows.
        manifest = self._manifest().collect()
        # The batch's sums feed several steps below; keep them for this call only.
        parts = {part: df.persist() for part, df in batch_parts(batch).items()}
        vendor_of = {"lines": "VendorNumber", "prices": "VendorNumber", "sales": "VendorNo",
                     "freight": "VendorNumber"}
        listed = None
        for part, column in vendor_of.items():
            b = parts[part].select(
                F.lit(part).alias("part"), vendor_bucket(column, self.buckets).alias("bucket")
            )
            listed = b if listed is None else listed.unionByName(b)
        # At most 4 x ``buckets`` rows: which buckets each part of the batch touches.
        batch_buckets: dict[str, set[int]] = {part: set() for part in vendor_of}
        for r in listed.distinct().collect():
            batch_buckets[r.part].add(r.bucket)
        touched = set().union(*batch_buckets.values())

        new_state = {}
        entries = [m for m in manifest if m.bucket not in touched or m.part == "summary"]
        for part, keys in PART_KEYS.items():
            old = self._read(manifest, part, parts[part].schema, touched)
            merged = _merge(old, parts[part], keys).withColumn(
                "bucket", vendor_bucket(vendor_of[part], self.buckets)
            )
            # One file per bucket: the next batch reads back only touched buckets.
            merged.repartition("bucket").write.mode("errorifexists").partitionBy("bucket").parquet(
                f"{self.root}/{part}/{version}"
            )
            new_state[part] = self._read_version(part, version, merged.schema).drop("bucket")
            had = {m.bucket for m in manifest if m.part == part}
            present = (had & touched) | batch_buckets[part]
            entries += [Row(part=part, bucket=b, version=version, rows=None, key_violations=None)
                        for b in sorted(present)]

        pairs = _touched_pairs(parts, new_state["lines"])
        fresh = recompute_pairs(new_state, pairs)
        kept = self._read(manifest, "summary", SUMMARY, touched).join(pairs, SUMMARY_KEY, "left_anti")
        new_rows = kept.unionByName(fresh).withColumn(
            "bucket", vendor_bucket("VendorNumber", self.buckets)
        )
        new_rows.repartition("bucket").write.mode("errorifexists").partitionBy("bucket").parquet(
            f"{self.root}/summary/{version}"
        )
        stored = self._read_version("summary", version, new_rows.schema)
        per_bucket = (
            stored.groupBy("bucket", *SUMMARY_KEY)
            .agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("bucket")
            .agg(
                F.sum("_n").alias("rows"),
                F.count_if((F.col("_n") > 1) | F.col("VendorNumber").isNull() | F.col("Brand").isNull())
                .alias("key_violations"),
            )
            .collect()
        )
        rewritten = {r.bucket for r in per_bucket}
        entries = [m for m in entries if not (m.part == "summary" and m.bucket in touched)]
        entries += [Row(part="summary", bucket=r.bucket, version=version, rows=r.rows,
                        key_violations=r.key_violations) for r in per_bucket]
        if not rewritten <= touched:
            raise RuntimeError(f"batch {batch_id} rewrote untouched buckets {rewritten - touched}")
        self.spark.createDataFrame(entries, MANIFEST_SCHEMA).write.mode("errorifexists").parquet(
            f"{self.root}/manifest/{version}"
        )
        for df in parts.values():
            df.unpersist()
        summary_entries = [m for m in entries if m.part == "summary"]
        self.spark.createDataFrame(
            [(batch_id, version.split("-", 1)[1],
              sum(m.rows or 0 for m in summary_entries),
              sum(m.key_violations or 0 for m in summary_entries),
              time.monotonic() - start)],
            LOG_SCHEMA,
        ).write.mode("append").parquet(f"{self.root}/log")
        return True

    def report(self) -> DataFrame:
        """One row per applied batch: rows stored, key violations and seconds."""
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return log
