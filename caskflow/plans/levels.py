"""Lasting changes in how much of a brand is sold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_cuts(series: np.ndarray, shortest: int) -> list[list[int]]:
    """Where to cut each row of ``series`` into stretches of at least ``shortest`` days, so
    that squared deviations from the stretches' means plus 3 v ln(n) for each cut are least; v
    is half the mean squared difference of successive days. Of equal sums, fewer cuts win,
    then earlier ones. All rows advance together, from the last day to the first."""
    rows, n = series.shape
    if n < 2 * shortest:
        return [[] for _ in range(rows)]
    zero = np.zeros((rows, 1))
    sums = np.hstack([zero, np.cumsum(series, axis=1)])
    squares = np.hstack([zero, np.cumsum(series**2, axis=1)])
    penalty = 1.5 * np.log(n) * np.mean(np.diff(series, axis=1) ** 2, axis=1)
    tolerance = 1e-10 * (1 + squares[:, -1])
    least = np.full((rows, n + 1), np.inf)
    cuts = np.zeros((rows, n + 1), np.int64)
    following = np.full((rows, n + 1), n)
    least[:, n] = -penalty  # the last stretch ends without a cut
    cuts[:, n] = -1
    for start in range(n - shortest, -1, -1):
        ends = np.append(np.arange(start + shortest, n - shortest + 1), n)
        total = sums[:, ends] - sums[:, [start]]
        cost = squares[:, ends] - squares[:, [start]] - total**2 / (ends - start)
        cost += least[:, ends] + penalty[:, None]
        lowest = cost.min(axis=1)
        equal = cost <= (lowest + tolerance)[:, None]
        count = np.where(equal, cuts[:, ends] + 1, n)
        chosen = count.argmin(axis=1)  # the first, so the earliest, of the fewest cuts
        least[:, start] = lowest
        cuts[:, start] = count.min(axis=1)
        following[:, start] = ends[chosen]
    found = []
    for row in following:
        places, at = [], row[0]
        while at < n:
            places.append(int(at))
            at = row[at]
        found.append(places)
    return found


def sales_level_shifts(sales: DataFrame, shortest: int = 28) -> DataFrame:
    """Days on which a brand's daily units moved to a new level that lasts at least
    ``shortest`` days, with the mean daily units before and after.

    Sales are summed by brand and day before a brand's days come together, so one row holds at
    most the days of the calendar, however much a brand sells. Days without sales are 0."""
    first = sales.agg(F.min("SalesDate")).scalar()
    last = sales.agg(F.max("SalesDate")).scalar()
    daily = sales.groupBy("Brand", "SalesDate").agg(F.coalesce(F.sum("SalesQuantity"), F.lit(0)).alias("units"))
    series = (
        daily.where("SalesDate IS NOT NULL")
        .groupBy("Brand")
        .agg(F.collect_list(F.struct(F.unix_date("SalesDate").alias("day"), "units")).alias("days"))
        .select("Brand", "days", F.unix_date(first).alias("first"), F.unix_date(last).alias("last"))
    )
    row = pa.schema([("Brand", pa.int64()), ("day", pa.int32()), ("level_before", pa.float64()), ("level_after", pa.float64())])

    def shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                brands, days, firsts, lasts = batch.slice(at, 256).columns
                start, end = firsts[0].as_py(), lasts[0].as_py()
                units = np.zeros((len(brands), end - start + 1))
                owner = np.repeat(np.arange(len(brands)), days.value_lengths().to_numpy(zero_copy_only=False))
                held = days.flatten()
                units[owner, held.field(0).to_numpy() - start] = held.field(1).to_numpy()
                out = []
                for brand, one, cuts in zip(brands.to_pylist(), units, best_cuts(units, shortest), strict=True):
                    levels = [float(part.mean()) for part in np.split(one, cuts)]
                    out += zip([brand] * len(cuts), [start + c for c in cuts], levels[:-1], levels[1:], strict=True)
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), row)], schema=row)

    found = series.mapInArrow(shifts, "Brand long, day int, level_before double, level_after double")
    return found.select("Brand", F.date_from_unix_date("day").alias("shift_date"), "level_before", "level_after")
