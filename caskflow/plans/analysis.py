"""The whole analysis over a stored summary, one distributed job per report.

The summary is built once and stored (see :mod:`caskflow.sources.sinks`); every report
then reads the stored copy, so no report repeats the joins over the raw tables.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caskflow.plans import profiles, reports
from caskflow.plans.summary import profitable_rows

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "column_profile": profiles.summary_column_profile,
    "describe_numeric": profiles.summary_description,
    "histogram": profiles.summary_histograms,
    "kernel_density": profiles.summary_densities,
    "box_stats": profiles.summary_box_stats,
    "correlation_matrix": profiles.summary_correlations,
    "profitable_rows": profitable_rows,
    "top_frequencies": reports.top_frequencies,
    "exact_quantiles": reports.sales_quantiles,
    "brand_performance": reports.brand_performance,
    "promotion_brands": reports.promotion_brands,
    "promotion_quadrant": reports.promotion_quadrant,
    "top_vendors_by_sales": reports.top_vendors_by_sales,
    "top_brands_by_sales": reports.top_brands_by_sales,
    "vendor_totals": reports.vendor_totals,
    "purchase_pareto": reports.purchase_pareto,
    "procurement_concentration": reports.procurement_concentration,
    "bulk_purchase_effect": reports.bulk_purchase_effect,
    "order_size_price_spread": reports.order_size_price_spread,
    "low_turnover_vendors": reports.low_turnover_vendors,
    "unsold_capital_by_vendor": reports.unsold_capital_by_vendor,
    "unsold_capital_total": reports.unsold_capital_total,
    "cohort_margin_intervals": reports.cohort_margin_intervals,
    "cohort_margin_test": reports.cohort_margin_test,
    "cohort_margin_histogram": reports.cohort_margin_histogram,
    "low_performing_vendors": reports.low_performing_vendors,
    "vendor_profitability": reports.vendor_profitability,
}


def run_analysis(spark: SparkSession, summary: DataFrame, out: str) -> DataFrame:
    """Write every report over ``summary`` to ``out/NAME`` and return
    (report, rows, seconds). Row counts are observed while writing."""
    results = []
    for name, build in REPORTS.items():
        start = time.monotonic()
        seen = Observation(f"report_{name}")
        build(summary).observe(seen, F.count(F.lit(1)).alias("rows")).write.mode(
            "errorifexists"
        ).parquet(f"{out}/{name}")
        results.append((name, int(seen.get["rows"]), time.monotonic() - start))
    return spark.createDataFrame(results, "report string, rows bigint, seconds double")
