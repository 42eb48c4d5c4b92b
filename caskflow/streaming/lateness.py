"""Lateness of sales lines in feed order.

A line is late when its SalesDate is more than ``tolerance_days`` before the greatest
SalesDate of every line stored before it. Feed order is (file modification time, file,
row index in file). The running maximum is a prefix scan computed without gathering the
feed: rows are cut into fixed-size blocks, each block's maximum is taken, a small table
of blocks gives the maximum of all earlier blocks, and only within a block are rows
ordered one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caskflow.streaming.changelog import EPOCH

BLOCK_ROWS = 1 << 22


def with_feed_position(df: DataFrame, date_col: str = "SalesDate") -> DataFrame:
    """Keep the date and its place in the feed, read from the file metadata."""
    return df.select(
        F.col(date_col).alias("_date"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def flag_late_lines(
    positioned: DataFrame,
    carried_max: Column | None = None,
    tolerance_days: int = 7,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``_prev_max`` (greatest earlier date, including ``carried_max`` from earlier
    batches) and ``_delay`` (days behind it, for late lines only)."""
    blocked = positioned.withColumn("_block", F.floor(F.col("_row") / F.lit(block_rows)))
    block_order = ["_mtime", "_file", "_block"]
    blocks = blocked.groupBy(*block_order).agg(F.max("_date").alias("_bmax"))
    # One row per block of up to block_rows lines: small next to the feed.
    earlier = blocks.select(
        "_file",
        "_block",
        F.max("_bmax")
        .over(Window.orderBy(*block_order).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
    )
    placed = blocked.join(F.broadcast(earlier), ["_file", "_block"], "inner")
    within = Window.partitionBy("_file", "_block").orderBy("_row").rowsBetween(
        Window.unboundedPreceding, -1
    )
    parts = [F.col("_before"), F.max("_date").over(within)]
    if carried_max is not None:
        parts.append(carried_max)
    prev = F.greatest(*parts)
    flagged = placed.withColumn("_prev_max", prev)
    gap = F.datediff(F.col("_prev_max"), F.col("_date"))
    return flagged.withColumn("_delay", F.when(gap > tolerance_days, gap))


def late_lines_by_month(flagged: DataFrame) -> DataFrame:
    """Late lines and the largest delay per calendar month of their date."""
    return (
        flagged.where(F.col("_delay").isNotNull())
        .groupBy(F.trunc("_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("late_lines"),
            F.max("_delay").cast("int").alias("max_delay_days"),
        )
    )


CARRY_SCHEMA = T.StructType(
    [T.StructField(EPOCH, T.LongType()), T.StructField("max_date", T.DateType())]
)


class LateLineSink:
    """foreachBatch target: flags late lines of each micro-batch against everything
    before it and appends per-month partial counts. The greatest date seen so far is
    kept in a one-row-per-batch log next to the counts, so a replayed batch sees the
    same history."""

    def __init__(self, spark: SparkSession, folder: str, tolerance_days: int = 7):
        self.spark = spark
        self.counts = f"{folder}/late_counts"
        self.carry = f"{folder}/carry"
        self.tolerance_days = tolerance_days

    def _carried(self, batch_id: int) -> Column | None:
        if batch_id == 0:
            return None
        log = self.spark.read.schema(CARRY_SCHEMA).parquet(self.carry)
        return log.where(F.col(EPOCH) < batch_id).agg(F.max("max_date")).scalar()

    def __call__(self, positioned: DataFrame, batch_id: int) -> None:
        """``positioned`` is a micro-batch of :func:`with_feed_position` rows."""
        positioned = positioned.persist()
        carried = self._carried(batch_id)
        flagged = flag_late_lines(positioned, carried, self.tolerance_days)
        counts = late_lines_by_month(flagged)
        counts.withColumn(EPOCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(
            self.counts
        )
        newest = positioned.agg(F.max("_date").alias("_m"))
        parts = [F.col("_m")] + ([carried] if carried is not None else [])
        newest.select(
            F.lit(batch_id).cast("long").alias(EPOCH),
            F.greatest(*parts).alias("max_date") if len(parts) > 1 else F.col("_m").alias("max_date"),
        ).write.mode("append").parquet(self.carry)
        positioned.unpersist()

    def result(self) -> DataFrame:
        """Late lines per month over all applied batches (replays collapse)."""
        log = self.spark.read.parquet(self.counts).distinct()
        return log.groupBy("month").agg(
            F.sum("late_lines").cast("long").alias("late_lines"),
            F.max("max_delay_days").cast("int").alias("max_delay_days"),
        )
