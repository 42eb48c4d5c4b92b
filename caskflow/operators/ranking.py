"""Ranking, top-k and share-of-total operators.

Top-k uses ``orderBy().limit(k)``, which Spark runs as a per-partition top-k followed by
a merge of k rows per partition. A full ranking of an unbounded result is computed
without a single-partition window: the result is range-partitioned and sorted, each
partition counts its rows, and a row's rank is the rows of earlier partitions plus its
position in its own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskflow.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (which must break ties), ranked 1..k."""
    head = df.orderBy(*order).limit(k)
    # The window sees at most k rows: the limit has already gathered them.
    return head.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*")


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Rank every row 1..n by ``order`` (which must break ties) without a global window.

    The sorted rows are stored once with their partition and position: a second sort could
    cut its partitions elsewhere, and the row counts would not fit the positions."""
    placed = materialize(
        df.sparkSession,
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()),
        "ranked",
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: small whatever the data size.
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    ranked = placed.join(F.broadcast(offsets), "_part").select(
        (
            F.col("_offset")
            + (F.col("_row") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS))
            + 1
        )
        .cast("long")
        .alias(rank_col),
        *[c for c in df.columns],
    )
    return ranked


def running_total(df: DataFrame, value: str, order: Sequence[Column], name: str) -> DataFrame:
    """Cumulative sum of ``value`` down a small, already limited result."""
    frame = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(frame))
