"""Queries without reference SQL, checked against direct computations in pandas."""

import math
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from caskflow import jobs
from tests.numpy_t import t_quantiles, t_two_sided_p_values
from caskflow.plans import reports
from caskflow.plans.summary import vendor_summary
from caskflow.sources.tables import load_tables


def _rank_ok(values: np.ndarray, got: float, q: float) -> bool:
    """``got`` occurs in ``values`` and some occurrence's rank is within 1% of q * n."""
    s = np.sort(values)
    n = len(s)
    lo = np.searchsorted(s, got, side="left")
    hi = np.searchsorted(s, got, side="right")
    if lo == hi:
        return False
    target = q * n
    return lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.fixture(scope="module")
def sales_pdf(sf001):
    return pq.read_table(os.path.join(sf001, "retail_sales.parquet")).to_pandas()


def test_approx_quantiles_by_vendor(spark, sf001, sales_pdf):
    got = {r.VendorNo: r for r in jobs.approx_sales_quantiles_by_vendor(spark, sf001).collect()}
    for vendor, grp in sales_pdf.groupby("VendorNo", dropna=False):
        vals = grp["SalesDollars"].dropna().astype(float).to_numpy()
        r = got[None if pd.isna(vendor) else int(vendor)]
        assert r.lines == len(vals)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert _rank_ok(vals, r[name], q), (vendor, name)


def test_approx_describe(spark, sf001, sales_pdf):
    got = {r.column: r for r in jobs.approx_describe_raw_sales(spark, sf001).collect()}
    assert set(got) == {"Store", "Brand", "SalesQuantity", "SalesDollars", "SalesPrice",
                        "Classification", "ExciseTax", "VendorNo"}
    for column, r in got.items():
        vals = sales_pdf[column].dropna().astype(float).to_numpy()
        assert r["count"] == len(vals)
        assert r.mean == pytest.approx(vals.mean()) and r.std == pytest.approx(vals.std(ddof=1))
        assert (r.min, r.max) == (vals.min(), vals.max())
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert _rank_ok(vals, r[name], q), (column, name)


def test_late_lines_against_a_sequential_scan(spark, sf001, sales_pdf):
    dates = pd.to_datetime(sales_pdf["SalesDate"])
    latest = None
    late = {}
    for d in dates:
        if pd.isna(d):
            continue
        if latest is not None and (latest - d).days > 7:
            month = d.date().replace(day=1)
            n, worst = late.get(month, (0, 0))
            late[month] = (n + 1, max(worst, (latest - d).days))
        latest = d if latest is None or d > latest else latest
    got = {r.month: (r.late_lines, r.max_delay_days) for r in jobs.sales_stream_late_lines(spark, sf001).collect()}
    assert got == late


@pytest.fixture(scope="module")
def summary_pdf(spark, sf001):
    s = vendor_summary(load_tables(spark, sf001))
    return s, s.toPandas()


def _cohorts(pdf):
    p = pdf[(pdf.GrossProfit > 0) & (pdf.ProfitMargin > 0) & (pdf.TotalSalesQuantity > 0)]
    sales = p.TotalSalesDollars.astype(float)
    top_t, low_t = np.quantile(sales, 0.75), np.quantile(sales, 0.25)
    return (p[sales >= top_t].ProfitMargin.astype(float).to_numpy(),
            p[sales <= low_t].ProfitMargin.astype(float).to_numpy())


def test_cohort_intervals_and_test(summary_pdf):
    s, pdf = summary_pdf
    top, low = _cohorts(pdf)
    ci = {r.cohort: r for r in reports.cohort_margin_intervals(s).collect()}
    for name, vals in (("top", top), ("low", low)):
        n, m, sd = len(vals), vals.mean(), vals.std(ddof=1)
        half = t_quantiles(0.975, n - 1) * sd / math.sqrt(n)
        assert (ci[name].n, ci[name].mean, ci[name].std) == (n, pytest.approx(m), pytest.approx(sd))
        assert (ci[name].lower, ci[name].upper) == (pytest.approx(m - half), pytest.approx(m + half))
    r = reports.cohort_margin_test(s).first()
    v1, v2 = top.var(ddof=1) / len(top), low.var(ddof=1) / len(low)
    t = (top.mean() - low.mean()) / math.sqrt(v1 + v2)
    dof = (v1 + v2) ** 2 / (v1**2 / (len(top) - 1) + v2**2 / (len(low) - 1))
    assert (r.t, r.dof) == (pytest.approx(t), pytest.approx(dof))
    assert r.p == pytest.approx(t_two_sided_p_values(t, dof)) and r.rejected == (r.p < 0.05)


def test_analysis_report_writes_every_report(spark, sf0001):
    got = {r.report: r.rows for r in jobs.analysis_report(spark, sf0001).collect()}
    assert got["column_profile"] == 18 and got["correlation_matrix"] == 256
    assert got["top_vendors_by_sales"] == jobs.top_vendors_by_sales(spark, sf0001).count()
