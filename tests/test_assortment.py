"""Brands ordered together, vendors under two numbers, level shifts and distinct brands."""

import datetime
import itertools
import tempfile

import numpy as np
from pyspark.sql import functions as F

from caskflow.plans.assortment import add_daily_brands, brands_between, brands_by_period
from caskflow.plans.baskets import brands_ordered_together
from caskflow.plans.levels import best_cuts, sales_level_shifts
from caskflow.plans.vendor_names import same_vendor_under_two_numbers
from caskflow.sources.tables import read_table
from tests.helpers import frame, tables


def test_large_orders_count_without_pairing(spark):
    # Brands 1 and 2 share the six large orders and one small one; 3 is on every order.
    orders = {po: [1, 2, 3, *range(10 * po, 10 * po + 9)] for po in range(1, 7)}
    orders |= {7: [1, 2, 3]} | {po: [3] for po in range(8, 40)}
    lines = [{"VendorNumber": 5, "PONumber": po, "Brand": b} for po, brands in orders.items() for b in brands]
    got = brands_ordered_together(frame(spark, "purchases", lines + lines[:20])).collect()
    assert [(r.Brand, r.OtherBrand, r.together) for r in got] == [(1, 2, 7)]
    assert abs(got[0].expected - 49 / 39) < 1e-12 and abs(got[0].lift - 39 / 7) < 1e-12


def test_vendor_names_ignore_case_padding_and_rare_spellings(spark):
    # Vendor names made up for this test.
    names = [(1, "  Oak  Hill Wines "), (1, "oak hill wines"), (1, "Other"), (2, "OAK HILL WINES"), (3, "Oak Hall Beers"),
             (4, "ab"), (5, "AB "), (6, None), (7, " ")]
    rows = [{"VendorNumber": n, "VendorName": name} for n, name in names]
    got = same_vendor_under_two_numbers(tables(spark, purchases=rows)).collect()
    assert sorted((r.VendorNumber, r.OtherVendorNumber, r.VendorName, r.similarity) for r in got) == [
        (1, 2, "oak hill wines", 1.0), (4, 5, "ab", 1.0)
    ]


def every_cut(n, shortest, start=0):
    """All ways to cut days start..n into stretches of at least ``shortest``."""
    if n - start >= shortest:
        yield []
    for at in range(start + shortest, n - shortest + 1):
        for rest in every_cut(n, shortest, at):
            yield [at, *rest]


def test_cuts_equal_trying_all(spark):
    random = np.random.default_rng(3)
    rows = random.integers(0, 3, (60, 14)) + np.repeat(random.integers(0, 9, (60, 2)), 7, axis=1)
    rows = np.vstack([rows, np.full((1, 14), 4), [[0, 0, 0, 5, 5, 5, 5, 5, 5, 5, 5, 0, 0, 0]]]).astype(float)
    ways = list(every_cut(14, 3))
    for row, got in zip(rows, best_cuts(rows, 3), strict=True):
        penalty = 1.5 * np.log(14) * np.mean(np.diff(row) ** 2)
        sums = [sum(((p - p.mean()) ** 2).sum() for p in np.split(row, w)) + penalty * len(w) for w in ways]
        equal = [w for w, s in zip(ways, sums) if s <= min(sums) + 1e-8]
        assert got == min(equal, key=lambda w: (len(w), w))


def test_planted_shift_is_found(spark):
    first = datetime.date(2026, 1, 1)
    units = {1: lambda d: 3 + d % 2 + 20 * (d >= 60), 2: lambda d: 7}
    sales = [
        {"Brand": b, "SalesDate": first + datetime.timedelta(d), "SalesQuantity": f(d)}
        for (b, f), d in itertools.product(units.items(), range(120))
    ]
    got = sales_level_shifts(frame(spark, "retail_sales", sales)).collect()
    assert [tuple(r) for r in got] == [(1, first + datetime.timedelta(60), 3.5, 23.5)]
    assert sales_level_shifts(frame(spark, "retail_sales", [])).collect() == []


def test_distinct_brands_from_daily_summaries(spark, sf001):
    sales = read_table(spark, sf001, "retail_sales")
    location = tempfile.mkdtemp() + "/daily"
    july = datetime.date(2026, 7, 1)
    add_daily_brands(sales.where(F.col("SalesDate") < july), location)
    add_daily_brands(sales.where(F.col("SalesDate") >= july), location)
    add_daily_brands(sales.where(F.col("SalesDate") >= july), location)  # an append that ran twice
    daily = spark.read.parquet(location)

    def close(got, exact):
        assert got.keys() == exact.keys()
        assert all(abs(got[k] - n) <= max(2, 0.05 * n) for k, n in exact.items())

    exact = {}
    for period in ("month", "quarter", "year"):
        counts = sales.groupBy("Store", F.trunc("SalesDate", period).alias("at")).agg(F.countDistinct("Brand").alias("n"))
        exact |= {(r.Store, period, r["at"]): r.n for r in counts.collect()}
    close({(r.Store, r.period, r.period_start): r.brands for r in brands_by_period(daily).collect()}, exact)
    span = datetime.date(2026, 3, 9), datetime.date(2026, 8, 2)
    counts = sales.where(F.col("SalesDate").between(*span)).groupBy("Store").agg(F.countDistinct("Brand").alias("n"))
    close({r.Store: r.brands for r in brands_between(daily, *span).collect()}, {r.Store: r.n for r in counts.collect()})
