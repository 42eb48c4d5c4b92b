"""Quantiles, terciles, histograms, box figures, correlations, intervals, Welch's test
and labels on small inputs with known answers."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from caskflow.functions.labels import compact_amount
from caskflow.functions.tdist import t_quantile, t_two_sided_p_value
from tests.numpy_t import t_quantiles, t_two_sided_p_values
from caskflow.operators.inference import mean_confidence_interval, welch_t_test
from caskflow.operators.ranking import global_rank
from caskflow.plans import reports
from tests.helpers import summary_frame


def values_frame(spark, values, group="g"):
    return spark.createDataFrame([(group, None if v is None else float(v)) for v in values], "g string, x double")


def test_global_rank_is_dense_and_ordered(spark):
    rows = [(i % 7, i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(5)
    ranked = global_rank(df, [F.col("a").desc(), F.col("b").asc()]).collect()
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    got = sorted(((r.rank, r.a, r.b) for r in ranked))
    assert [(a, b) for _, a, b in got] == expected
    assert [r for r, _, _ in got] == list(range(1, 501))


def test_terciles(spark):
    base = dict(GrossProfit=1, ProfitMargin=1, TotalSalesQuantity=1, TotalPurchaseDollars=6)
    s = summary_frame(spark, [dict(base, Brand=i, TotalPurchaseQuantity=q) for i, q in enumerate([1, 2, 2, 2, 3, 4])])
    effect = {r.OrderSize: (r.rows, r.UnitPurchasePrice) for r in reports.bulk_purchase_effect(s).collect()}
    assert effect["Small"][0] == 4 and effect["Medium"] == (0, None) and effect["Large"][0] == 2
    bad = summary_frame(spark, [dict(base, Brand=i, TotalPurchaseQuantity=q) for i, q in enumerate([1, 1, 1, 1, 2])])
    with pytest.raises(Exception, match="not distinct"):
        reports.order_size_terciles(bad).collect()


def test_t_distribution(spark):
    expected = [12.706205, 4.302653, 2.776445, 2.228139, 1.962339]
    dofs = [1.0, 2.0, 4.0, 10.0, 1000.0]
    assert t_quantiles(0.975, np.array(dofs)) == pytest.approx(expected, abs=1e-6)
    df = spark.createDataFrame([(d,) for d in dofs], "dof double")
    got = [r[0] for r in df.select(t_quantile(F.lit(0.975), F.col("dof"))).collect()]
    assert got == pytest.approx(expected, abs=1e-6)
    assert got == pytest.approx(list(t_quantiles(0.975, np.array(dofs))), rel=1e-9)
    assert t_two_sided_p_values(np.array([-1.897367]), np.array([5.882353]))[0] == pytest.approx(0.107531, abs=1e-6)
    p = spark.range(1).select(t_two_sided_p_value(F.lit(-1.897367), F.lit(5.882353))).first()[0]
    assert p == pytest.approx(0.107531, abs=1e-6)


def test_interval_and_welch(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4, 5]] + [("b", float(v)) for v in [2, 4, 6, 8, 10]],
                               "cohort string, m double")
    ci = {r.cohort: r for r in mean_confidence_interval(df, "cohort", "m", ["a", "b", "c"]).collect()}
    assert (ci["a"].mean, ci["a"].lower, ci["a"].upper) == pytest.approx((3.0, 1.036757, 4.963243), abs=1e-6)
    assert ci["c"].n == 0 and ci["c"].lower is None
    r = welch_t_test(df, "cohort", "m", "a", "b").first()
    assert (r.t, r.dof, r.p) == pytest.approx((-1.897367, 5.882353, 0.107531), abs=1e-6)
    assert r.rejected is False
    one = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("b", 3.0)], "cohort string, m double")
    r = welch_t_test(one, "cohort", "m", "a", "b").first()
    assert r.t is None and r.p is None and r.rejected is False


def test_labels(spark):
    df = spark.createDataFrame([(v,) for v in ["1500000", "999999", "1000", "950", "-2500", "12.5"]], "v string")
    got = [r.label for r in df.select(compact_amount(F.col("v").cast("decimal(25,4)")).alias("label")).collect()]
    assert got == [" 1.50 M", " 1000.00 K", " 1.00 K", "950.0", "-2500.0", "12.5"]
