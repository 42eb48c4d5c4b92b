"""Expected units per brand."""

from datetime import timedelta

from pyspark.sql import functions as F

from caskflow.plans.demand import PERIOD, brand_demand_forecast
from caskflow.sources.tables import read_table


def test_backtest_beats_repeating_the_period_before(spark, sf001):
    sales = read_table(spark, sf001, "retail_sales")
    last = sales.agg(F.max("SalesDate")).first()[0]
    age = F.datediff(F.lit(last), "SalesDate")
    before = F.when((age >= PERIOD) & (age < 2 * PERIOD), F.col("SalesQuantity"))
    previous = {r.Brand: r.units or 0 for r in sales.groupBy("Brand").agg(F.sum(before).alias("units")).collect()}
    rows = brand_demand_forecast(sales).collect()
    assert len(rows) == len(previous) and all(r.backtest >= 0 and r.forecast >= 0 for r in rows)
    assert sum(abs(r.backtest - r.actual) for r in rows) < sum(abs(previous[r.Brand] - r.actual) for r in rows)

    known = sales.where(F.col("SalesDate") <= last - timedelta(days=PERIOD))
    if known.where(F.col("SalesDate") == last - timedelta(days=PERIOD)).isEmpty():
        return
    learned = {r.Brand: r.forecast for r in brand_demand_forecast(known).collect()}
    assert all(abs(r.backtest - learned.get(r.Brand, 0.0)) < 1e-6 for r in rows)
