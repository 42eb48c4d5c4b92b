"""Student's t distribution as Spark column expressions.

Spark has no t distribution function. Both quantities needed here rest on the
regularised incomplete beta function I_x(a, b), which Spark reaches through its
built-in ``reflect`` on the commons-math3 library bundled with Spark, so the work stays
in the JVM and needs no Python on the executors:

- two-sided tail probability: P(|T| >= |t|) = I(dof / (dof + t^2); dof/2, 1/2)
- quantile: bisection on x for I_x(dof/2, 1/2) = 2 (1 - p), then t = sqrt(dof (1 - x) / x)

These are evaluated on one row per group of an already aggregated result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BISECTION_STEPS = 200


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b), the regularised incomplete beta function."""
    return F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    ).cast("double")


def t_two_sided_p_value(t: Column, dof: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    return regularized_beta(dof / (dof + t * t), dof / 2.0, F.lit(0.5))


def t_quantile(prob: Column, dof: Column) -> Column:
    """The ``prob``-quantile of Student's t for 0.5 < prob < 1; null when dof <= 0."""
    target = (F.lit(1.0) - prob) * 2.0

    def step(acc: Column, _: Column) -> Column:
        mid = (acc["lo"] + acc["hi"]) / 2.0
        below = regularized_beta(mid, dof / 2.0, F.lit(0.5)) < target
        return F.when(below, F.struct(mid.alias("lo"), acc["hi"].alias("hi"))).otherwise(
            F.struct(acc["lo"].alias("lo"), mid.alias("hi"))
        )

    start = F.struct(F.lit(0.0).alias("lo"), F.lit(1.0).alias("hi"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(BISECTION_STEPS)), start, step)
    x = (found["lo"] + found["hi"]) / 2.0
    return F.when(dof > 0, F.sqrt(dof * (F.lit(1.0) - x) / x))
