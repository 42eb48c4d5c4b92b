"""Streaming totals survive a stop and restart without losing or double-counting
rows, and late lines are found in feed order."""

import datetime
import tempfile

from pyspark.sql import functions as F

from caskflow.plans.summary import sales_by_vendor_brand
from caskflow.sources.tables import read_table
from caskflow.streaming import changelog, lateness, totals


def _feed(spark, source, sales, parts, first, last):
    for i in range(first, last):
        sales.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(source)


def test_sales_totals_restart(spark, sf0001):
    sales = read_table(spark, sf0001, "retail_sales")
    parts = sales.withColumn("_part", (F.col("_metadata.row_index") % 3).cast("int")).select(*sales.columns, "_part")
    work = tempfile.mkdtemp()
    source, sink, ckpt = f"{work}/in", f"{work}/changes", f"{work}/ckpt"
    _feed(spark, source, parts, 3, 0, 2)
    for _ in range(2):  # the second run finds nothing new
        q = changelog.start_update_stream(
            totals.sales_vendor_brand_totals(changelog.read_stream(spark, source, "retail_sales", 1)), sink, ckpt)
        changelog.run_to_end(q)
    assert changelog.compact(spark, sink, ["VendorNo", "Brand"], f"{work}/snapshots") >= 0
    _feed(spark, source, parts, 3, 2, 3)
    q = changelog.start_update_stream(
        totals.sales_vendor_brand_totals(changelog.read_stream(spark, source, "retail_sales", 1)), sink, ckpt)
    changelog.run_to_end(q)
    got = changelog.latest_per_key(spark, sink, ["VendorNo", "Brand"], f"{work}/snapshots")
    assert got.exceptAll(changelog.latest_per_key(spark, sink, ["VendorNo", "Brand"])).count() == 0
    expected = sales_by_vendor_brand(sales)
    joined = got.join(expected, ["VendorNo", "Brand"], "full_outer")
    assert joined.where(
        F.col("TotalSalesDollars").isNull() | (F.col("TotalSalesDollars") != F.col("TotalSales"))
        | (F.col("lines").isNull())
    ).count() == 0
    assert got.agg(F.sum("lines")).first()[0] == sales.count()


def test_invoice_repeats_dropped_across_batches(spark):
    work = tempfile.mkdtemp()
    source = f"{work}/in"
    rows = [(1, 100, 2.0), (1, 101, 3.0), (2, None, 1.0)]
    schema = "VendorNumber long, PONumber long, Freight double"
    from caskflow.schemas import VENDOR_INVOICE

    def write(data, name):
        df = spark.createDataFrame(data, schema)
        full = df.select(*[F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in VENDOR_INVOICE.fields])
        full.coalesce(1).write.mode("append").parquet(source)

    write(rows, "vendor_invoice-0.parquet")
    write([(1, 100, 2.0), (2, None, 1.0)], "vendor_invoice-1.parquet")  # a repeat and a second unkeyed row
    q = changelog.start_update_stream(
        totals.invoice_freight_by_vendor(changelog.read_stream(spark, source, "vendor_invoice", 1)),
        f"{work}/changes", f"{work}/ckpt")
    changelog.run_to_end(q)
    got = {r.VendorNumber: (r.invoices, float(r.Freight)) for r in
           changelog.latest_per_key(spark, f"{work}/changes", ["VendorNumber"]).collect()}
    assert got == {1: (2, 5.0), 2: (2, 2.0)}


def test_late_lines_in_feed_order(spark):
    d = datetime.date
    dates = [d(2026, 1, 10), d(2026, 1, 20), d(2026, 1, 12), d(2026, 1, 14), None, d(2026, 2, 1), d(2026, 1, 5)]
    rows = [(dt, 0, "f", i) for i, dt in enumerate(dates)]
    df = spark.createDataFrame(rows, "_date date, _mtime long, _file string, _row long")
    for block in (2, 100):
        flagged = lateness.flag_late_lines(df, None, 7, block_rows=block)
        got = {(r.month, r.late_lines, r.max_delay_days) for r in lateness.late_lines_by_month(flagged).collect()}
        assert got == {(d(2026, 1, 1), 2, 27)}


def test_streams_read_a_table_of_several_files(spark, sf0001):
    from caskflow import jobs

    folder = tempfile.mkdtemp()
    for name in ("retail_sales", "purchases", "vendor_invoice"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (jobs.sales_stream_vendor_brand_totals, jobs.purchases_stream_vendor_brand_totals,
                jobs.invoice_stream_freight_by_vendor, jobs.sales_stream_monthly_totals):
        one, several = job(spark, sf0001), job(spark, folder)
        assert one.exceptAll(several).isEmpty() and several.exceptAll(one).isEmpty()
    assert jobs.sales_stream_late_lines(spark, folder).count() >= 0
