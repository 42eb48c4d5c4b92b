"""Runnable jobs: each takes a session and the folder of raw Parquet tables
(``purchases``, ``purchase_prices``, ``retail_sales``, ``vendor_invoice``, stored as
``NAME.parquet``) and returns the result as a DataFrame.

Jobs that store something (the summary, a quarantine, clustered copies, stream state)
write under a fresh folder inside ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.operators.profiling import numeric_columns
from caskflow.plans import (
    assortment, baskets, checks, costs, demand, invoices, levels, profiles, reports, spotcheck, stock, summary, trends,
    vendor_names,
)
from caskflow.session import materialize, new_run_dir
from caskflow.sources import catalog, layout, sinks
from caskflow.sources.sinks import summary_location
from caskflow.sources.tables import load_tables, read_table
from caskflow.streaming import changelog, lateness, totals

# The vendor the spot checks look at: the largest vendor, present at every size.
SPOT_CHECK_VENDOR = 5523


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    """The summary, materialised once into the work folder: reports read it several
    times (thresholds, then rows), and the stored copy cuts the lineage back to the raw
    tables."""
    return materialize(spark, summary.vendor_summary(load_tables(spark, folder)), "summary")


# Summary builds -------------------------------------------------------------------

def vendor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build, check and store the summary; return the stored table. It replaces the one of
    the run before for all who read :func:`summary_location` with ``sinks.read_summary``."""
    tables = load_tables(spark, folder)
    location = summary_location(spark, folder)
    commit = sinks.store_summary(
        spark,
        summary.vendor_summary(tables),
        location,
        volume_failures=checks.volume_parse_failures(tables.purchase_prices),
    )
    return sinks.read_version(spark, location, commit.version)


def vendor_summary_paid(spark: SparkSession, folder: str) -> DataFrame:
    return summary.vendor_summary_paid(load_tables(spark, folder))


def purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return summary.purchase_summary(t.purchases, t.purchase_prices)


def purchase_summary_paid(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return summary.purchase_summary_paid(t.purchases, t.purchase_prices)


def purchase_ranking(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.sql import functions as F

    from caskflow.operators.ranking import global_rank

    t = load_tables(spark, folder)
    groups = summary.purchase_groups_for_ranking(t.purchases, t.purchase_prices)
    order = [
        F.col("TotalPurchasePrice").desc_nulls_last(),
        F.col("VendorNumber").asc_nulls_last(),
        F.col("Brand").asc_nulls_last(),
        F.col("PurchasePrice").asc_nulls_last(),
        F.col("VendorName").asc_nulls_last(),
        F.col("Volume").asc_nulls_last(),
        F.col("ActualPrice").asc_nulls_last(),
    ]
    return global_rank(groups, order).select(
        "VendorNumber", "VendorName", "Brand", "PurchasePrice", "Volume", "ActualPrice",
        "TotalQuantity", "TotalPurchasePrice", F.col("rank").cast("int"),
    )


def sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary.sales_summary(read_table(spark, folder, "retail_sales"))


def sales_by_vendor_brand(spark: SparkSession, folder: str) -> DataFrame:
    return summary.sales_by_vendor_brand(read_table(spark, folder, "retail_sales"))


def freight_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary.freight_summary(read_table(spark, folder, "vendor_invoice"))


def profitable_rows(spark: SparkSession, folder: str) -> DataFrame:
    return summary.profitable_rows(_summary(spark, folder))


# Business questions ---------------------------------------------------------------

def vendor_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vendor_totals(_summary(spark, folder))


def brand_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_performance(_summary(spark, folder))


def exact_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_quantiles(_summary(spark, folder))


def promotion_brands(spark: SparkSession, folder: str) -> DataFrame:
    return reports.promotion_brands(_summary(spark, folder))


def promotion_quadrant(spark: SparkSession, folder: str) -> DataFrame:
    return reports.promotion_quadrant(_summary(spark, folder))


def top_vendors_by_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_vendors_by_sales(_summary(spark, folder))


def top_brands_by_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_brands_by_sales(_summary(spark, folder))


def purchase_pareto(spark: SparkSession, folder: str) -> DataFrame:
    return reports.purchase_pareto(_summary(spark, folder))


def procurement_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return reports.procurement_concentration(_summary(spark, folder))


def order_size_terciles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_size_terciles(_summary(spark, folder))


def bulk_purchase_effect(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bulk_purchase_effect(_summary(spark, folder))


def order_size_price_spread(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_size_price_spread(_summary(spark, folder))


def low_turnover_vendors(spark: SparkSession, folder: str) -> DataFrame:
    return reports.low_turnover_vendors(_summary(spark, folder))


def unsold_capital_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unsold_capital_by_vendor(_summary(spark, folder))


def unsold_capital_total(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unsold_capital_total(_summary(spark, folder))


def low_performing_vendors(spark: SparkSession, folder: str) -> DataFrame:
    return reports.low_performing_vendors(_summary(spark, folder))


def vendor_profitability(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vendor_profitability(_summary(spark, folder))


def top_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_frequencies(_summary(spark, folder))


def cohort_margin_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cohort_margin_intervals(_summary(spark, folder))


def cohort_margin_test(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cohort_margin_test(_summary(spark, folder))


def cohort_margin_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cohort_margin_histogram(_summary(spark, folder))


def sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.sales_trend(read_table(spark, folder, "retail_sales"))


# Profiles -------------------------------------------------------------------------

def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.summary_column_profile(_summary(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.summary_description(_summary(spark, folder))


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.summary_histograms(_summary(spark, folder))


def kernel_density(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.summary_densities(_summary(spark, folder))


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.summary_box_stats(_summary(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.summary_correlations(_summary(spark, folder))


def approx_sales_quantiles_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    from caskflow.operators.quantiles import approx_quantiles

    sales = read_table(spark, folder, "retail_sales")
    return approx_quantiles(sales, "SalesDollars", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, ["VendorNo"])


def approx_describe_raw_sales(spark: SparkSession, folder: str) -> DataFrame:
    from caskflow.operators.profiling import approx_describe

    sales = read_table(spark, folder, "retail_sales")
    return approx_describe(sales, numeric_columns(sales))


# Data quality ---------------------------------------------------------------------

def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return checks.table_null_counts(load_tables(spark, folder))


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    return checks.table_duplicate_counts(load_tables(spark, folder))


def drop_duplicate_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return checks.drop_duplicate_rows(read_table(spark, folder, "purchases"))


def distinct_string_values(spark: SparkSession, folder: str) -> DataFrame:
    return checks.distinct_string_values(load_tables(spark, folder))


def summary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return checks.summary_key_check(_summary(spark, folder))


def vendor_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return checks.vendor_name_variants(load_tables(spark, folder))


def price_list_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return checks.price_list_duplicates(read_table(spark, folder, "purchase_prices"))


def unlisted_purchases(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return checks.unlisted_purchases(t.purchases, t.purchase_prices)


def unpurchased_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return checks.unpurchased_sales(t.retail_sales, t.purchases, t.purchase_prices)


def volume_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine price-list rows with unparseable volumes; return the stored rows."""
    failing = checks.volume_parse_failures(read_table(spark, folder, "purchase_prices"))
    path = sinks.write_quarantine(failing, new_run_dir(spark, "volume_quarantine"))
    return spark.read.parquet(path)


def long_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    return checks.long_descriptions(_summary(spark, folder))


def invoice_purchase_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return checks.invoice_purchase_reconciliation(t.vendor_invoice, t.purchases)


# Spot checks ----------------------------------------------------------------------

def vendor_purchases_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    return spotcheck.vendor_purchases_by_brand(read_table(spark, folder, "purchases"), SPOT_CHECK_VENDOR)


def vendor_sales_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    return spotcheck.vendor_sales_by_brand(read_table(spark, folder, "retail_sales"), SPOT_CHECK_VENDOR)


def vendor_prices_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    return spotcheck.vendor_prices_by_brand(read_table(spark, folder, "purchase_prices"), SPOT_CHECK_VENDOR)


def vendor_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return spotcheck.vendor_invoices(read_table(spark, folder, "vendor_invoice"), SPOT_CHECK_VENDOR)


# Catalog and layout ---------------------------------------------------------------

def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.table_inventory(load_tables(spark, folder).by_name())


def table_columns(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.table_columns(spark, load_tables(spark, folder).by_name())


def write_clustered(spark: SparkSession, folder: str) -> DataFrame:
    import uuid

    location = new_run_dir(spark, "clustered")
    prefix = f"clustered_{uuid.uuid4().hex[:12]}_"
    tables = load_tables(spark, folder)
    names = layout.write_clustered(spark, tables, location, prefix)
    return layout.clustered_row_counts(spark, names, tables)


# Streams --------------------------------------------------------------------------

def _stream_totals(spark, folder, table, build, keys, purpose):
    run = new_run_dir(spark, purpose)
    stream = changelog.read_table_stream(spark, folder, table)
    query = changelog.start_update_stream(build(stream), f"{run}/changes", f"{run}/checkpoint")
    changelog.run_to_end(query)
    return changelog.latest_per_key(spark, f"{run}/changes", keys)


def sales_stream_vendor_brand_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_totals(spark, folder, "retail_sales", totals.sales_vendor_brand_totals,
                          ["VendorNo", "Brand"], "sales_stream_totals")


def purchases_stream_vendor_brand_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_totals(spark, folder, "purchases", totals.purchase_vendor_brand_totals,
                          ["VendorNumber", "Brand"], "purchase_stream_totals")


def invoice_stream_freight_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_totals(spark, folder, "vendor_invoice", totals.invoice_freight_by_vendor,
                          ["VendorNumber"], "invoice_stream_freight")


def sales_stream_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_totals(spark, folder, "retail_sales", totals.monthly_sales_totals,
                          ["month"], "sales_stream_monthly")


def sales_stream_late_lines(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "sales_stream_late_lines")
    sink = lateness.LateLineSink(spark, f"{run}/state")
    stream = lateness.with_feed_position(changelog.read_table_stream(spark, folder, "retail_sales"))
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    changelog.run_to_end(query)
    return sink.result()


# Invoices -------------------------------------------------------------------------

def vendor_payment_lag(spark: SparkSession, folder: str) -> DataFrame:
    return invoices.vendor_payment_lag(read_table(spark, folder, "vendor_invoice"))


def net_profit_by_vendor_brand(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return invoices.net_profit_by_vendor_brand(t.purchases, t.retail_sales, t.vendor_invoice)


# Stock and demand -----------------------------------------------------------------

def stock_ageing(spark: SparkSession, folder: str) -> DataFrame:
    return stock.stock_ageing(read_table(spark, folder, "purchases"), read_table(spark, folder, "retail_sales"))


def reorder_points(spark: SparkSession, folder: str) -> DataFrame:
    return stock.reorder_points(read_table(spark, folder, "purchases"), read_table(spark, folder, "retail_sales"))


def sales_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    return demand.sales_seasonality(read_table(spark, folder, "retail_sales"))


def brand_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return demand.brand_demand_forecast(read_table(spark, folder, "retail_sales"))


# Margins and billing --------------------------------------------------------------

def margin_at_purchase_cost(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return costs.margin_at_purchase_cost(t.retail_sales, t.purchases)


def suspected_double_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return invoices.suspected_double_invoices(read_table(spark, folder, "vendor_invoice"))


def sales_by_every_level(spark: SparkSession, folder: str) -> DataFrame:
    return trends.sales_by_every_level(read_table(spark, folder, "retail_sales"))


# Assortment and vendors -----------------------------------------------------------

def brands_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.brands_ordered_together(read_table(spark, folder, "purchases"))


def same_vendor_under_two_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return vendor_names.same_vendor_under_two_numbers(load_tables(spark, folder))


def sales_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return levels.sales_level_shifts(read_table(spark, folder, "retail_sales"))


def brands_sold_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Store a summary per store and day, then count every period from the summaries."""
    location = new_run_dir(spark, "daily_brands")
    assortment.add_daily_brands(read_table(spark, folder, "retail_sales"), location)
    return assortment.brands_by_period(spark.read.parquet(location))


# Whole analysis -------------------------------------------------------------------

def analysis_report(spark: SparkSession, folder: str) -> DataFrame:
    """Store the summary, run every report over the stored copy, and return the
    (report, rows, path) inventory of what was written."""
    from caskflow.plans.analysis import run_analysis

    tables = load_tables(spark, folder)
    run = new_run_dir(spark, "analysis")
    commit = sinks.store_summary(
        spark,
        summary.vendor_summary(tables),
        f"{run}/summary",
        volume_failures=checks.volume_parse_failures(tables.purchase_prices),
    )
    stored = sinks.read_version(spark, f"{run}/summary", commit.version)
    return run_analysis(spark, stored, f"{run}/reports").select(
        "report", "rows", F.concat(F.lit(f"{run}/reports/"), F.col("report")).alias("path")
    )
