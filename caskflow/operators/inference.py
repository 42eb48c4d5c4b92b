"""Confidence intervals and Welch's t-test from aggregated moments.

Spark aggregates count, mean and sample variance per group in one pass; the t
distribution (see :mod:`caskflow.functions.tdist`) then sees one row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.functions.tdist import t_quantile, t_two_sided_p_value


def moments_row(df: DataFrame, group: str, value: str, groups: Sequence[str]) -> DataFrame:
    """One row with n_G, mean_G and var_G (sample variance) for each listed group G,
    from a single aggregation pass."""
    x = F.col(value).cast("double")
    aggs = []
    for g in groups:
        in_g = (F.col(group) == F.lit(g)) & x.isNotNull()
        aggs += [
            F.count_if(in_g).cast("long").alias(f"n_{g}"),
            F.avg(F.when(in_g, x)).alias(f"mean_{g}"),
            F.var_samp(F.when(in_g, x)).alias(f"var_{g}"),
        ]
    return df.agg(*aggs)


def group_moments(df: DataFrame, group: str, value: str, groups: Sequence[str]) -> DataFrame:
    """(group, n, mean, var) for each listed group, present even when empty."""
    one = moments_row(df, group, value, groups)
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(g).alias(group),
                        F.col(f"n_{g}").alias("n"),
                        F.col(f"mean_{g}").alias("mean"),
                        F.col(f"var_{g}").alias("var"),
                    )
                    for g in groups
                ]
            )
        )
    )


def mean_confidence_interval(
    df: DataFrame, group: str, value: str, groups: Sequence[str], confidence: float = 0.95
) -> DataFrame:
    """mean -/+ t((1 + confidence) / 2, n - 1) * s / sqrt(n) per group (sample s).

    std, lower and upper are null when a group has fewer than two values."""
    m = group_moments(df, group, value, groups)
    enough = F.col("n") >= 2
    std = F.when(enough, F.sqrt("var"))
    t = t_quantile(F.lit((1.0 + confidence) / 2.0), (F.col("n") - 1).cast("double"))
    half = F.when(enough, t * std / F.sqrt(F.col("n").cast("double")))
    return m.select(
        group,
        "n",
        "mean",
        std.alias("std"),
        (F.col("mean") - half).alias("lower"),
        (F.col("mean") + half).alias("upper"),
    )


def welch_t_test(
    df: DataFrame, group: str, value: str, first: str, second: str, alpha: float = 0.05
) -> DataFrame:
    """Two-sided unequal-variance t-test of ``first`` against ``second`` (t is first
    minus second). t, dof and p are null, and rejected false, when a group has fewer
    than two values or both variances are 0."""
    both = moments_row(df, group, value, [first, second]).select(
        F.col(f"n_{first}").alias("n1"),
        F.col(f"mean_{first}").alias("m1"),
        F.col(f"var_{first}").alias("s1"),
        F.col(f"n_{second}").alias("n2"),
        F.col(f"mean_{second}").alias("m2"),
        F.col(f"var_{second}").alias("s2"),
    )
    v1 = F.col("s1") / F.col("n1")
    v2 = F.col("s2") / F.col("n2")
    ok = (F.col("n1") >= 2) & (F.col("n2") >= 2) & ((v1 + v2) > 0)
    t = F.when(ok, (F.col("m1") - F.col("m2")) / F.sqrt(v1 + v2))
    dof = F.when(
        ok,
        F.pow(v1 + v2, 2)
        / (F.pow(v1, 2) / (F.col("n1") - 1) + F.pow(v2, 2) / (F.col("n2") - 1)),
    )
    with_stats = both.select("*", t.alias("t"), dof.alias("dof"))
    p = F.when(F.col("t").isNotNull(), t_two_sided_p_value(F.col("t"), F.col("dof")))
    return with_stats.select(
        F.col("n1").alias(f"n_{first}"),
        F.col("n2").alias(f"n_{second}"),
        F.col("m1").alias(f"mean_{first}"),
        F.col("m2").alias(f"mean_{second}"),
        "t",
        "dof",
        p.alias("p"),
    ).withColumn("rejected", F.coalesce(F.col("p") < alpha, F.lit(False)))
