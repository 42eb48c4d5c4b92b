"""Business questions over the vendor-by-brand summary.

Each function takes the typed summary (see :func:`caskflow.plans.summary.vendor_summary`)
and returns a small result. Questions marked "profitable" work on
:func:`~caskflow.plans.summary.profitable_rows`. Global thresholds are exact quantiles
held in scalar subqueries, so every task reads them without a driver round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskflow.functions.labels import compact_amount
from caskflow.functions.numeric import round_half_even, safe_double_ratio
from caskflow.operators.inference import mean_confidence_interval, welch_t_test
from caskflow.operators.profiling import box_stats, histogram
from caskflow.operators.profiling import to_long
from caskflow.operators.quantiles import exact_quantiles, quantile_scalars
from caskflow.operators.ranking import global_rank, running_total, top_k
from caskflow.plans.summary import profitable_rows
from caskflow.schemas import MONEY_SUM


def vendor_totals(summary: DataFrame) -> DataFrame:
    """Purchase, profit and sales totals per vendor name over profitable rows.

    Names are exact text: two spellings are two vendors, and vendor numbers sharing a
    name merge. Rows without a name are left out."""
    return (
        profitable_rows(summary)
        .where(F.col("VendorName").isNotNull())
        .groupBy("VendorName")
        .agg(
            F.sum("TotalPurchaseDollars").alias("TotalPurchaseDollars"),
            F.sum("GrossProfit").alias("GrossProfit"),
            F.sum("TotalSalesDollars").alias("TotalSalesDollars"),
        )
    )


def unrounded_mean(column: str) -> Column:
    """Mean of a decimal column as a double; ``avg`` would round it to the decimal's scale."""
    return F.try_divide(F.sum(column).cast("double"), F.count(column).cast("double"))


def brand_performance(summary: DataFrame) -> DataFrame:
    """Sales total and unweighted mean profit margin per brand over profitable rows."""
    return (
        profitable_rows(summary)
        .groupBy("Brand")
        .agg(
            F.sum("TotalSalesDollars").alias("TotalSalesDollars"),
            unrounded_mean("ProfitMargin").alias("ProfitMargin"),
        )
    )


def promotion_quadrant(
    summary: DataFrame,
    max_sales: float | None = None,
    low_sales_q: float = 0.15,
    high_margin_q: float = 0.85,
) -> DataFrame:
    """Every brand with sales, margin, promotion flag and both thresholds.

    A brand needs promotion when its sales are at most the ``low_sales_q`` quantile of
    brand sales and its margin at least the ``high_margin_q`` quantile of brand margins.
    ``max_sales`` optionally keeps brands below that amount; thresholds still come from
    all brands."""
    brands = brand_performance(summary)
    # Both thresholds from one quantile pass over the two brand measures.
    per_measure = exact_quantiles(
        to_long(brands, ["TotalSalesDollars", "ProfitMargin"]),
        "value",
        sorted({low_sales_q, high_margin_q}),
        ["column"],
    )

    def pick(column: str, q: float):
        return F.max(
            F.when((F.col("column") == column) & (F.col("q") == F.lit(float(q))), F.col("value"))
        )

    limits = per_measure.agg(
        F.struct(
            pick("TotalSalesDollars", low_sales_q).alias("low"),
            pick("ProfitMargin", high_margin_q).alias("high"),
        )
    ).scalar()
    low, high = limits["low"], limits["high"]
    flagged = brands.select(
        "Brand",
        "TotalSalesDollars",
        "ProfitMargin",
        F.when(
            (F.col("TotalSalesDollars") <= low) & (F.col("ProfitMargin") >= high),
            F.lit("Needs Promotion"),
        )
        .otherwise(F.lit("Normal"))
        .alias("PromotionFlag"),
        low.alias("low_sales"),
        high.alias("high_margin"),
    )
    if max_sales is not None:
        flagged = flagged.where(F.col("TotalSalesDollars") < F.lit(max_sales))
    return flagged


def promotion_brands(
    summary: DataFrame, low_sales_q: float = 0.15, high_margin_q: float = 0.85
) -> DataFrame:
    """Brands with low sales but high margins, ranked by sales ascending."""
    flagged = promotion_quadrant(summary, None, low_sales_q, high_margin_q).where(
        F.col("PromotionFlag") == "Needs Promotion"
    )
    ranked = global_rank(
        flagged.select("Brand", "TotalSalesDollars", "ProfitMargin"),
        [F.col("TotalSalesDollars").asc(), F.col("Brand").asc()],
    )
    return ranked.select("Brand", "TotalSalesDollars", "ProfitMargin", F.col("rank").cast("int"))


def _labelled_top(df: DataFrame, key: str, amount: str, k: int, descending: bool = True) -> DataFrame:
    order = [
        F.col(amount).desc_nulls_last() if descending else F.col(amount).asc_nulls_last(),
        F.col(key).asc(),
    ]
    top = top_k(df.select(key, amount), k, order)
    return top.select("rank", key, amount, compact_amount(amount).alias("label"))


def top_vendors_by_sales(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k vendor names with the highest sales over profitable rows, labelled."""
    sales = (
        profitable_rows(summary)
        .where(F.col("VendorName").isNotNull())
        .groupBy("VendorName")
        .agg(F.sum("TotalSalesDollars").alias("TotalSalesDollars"))
    )
    return _labelled_top(sales, "VendorName", "TotalSalesDollars", k)


def top_brands_by_sales(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k brands with the highest sales over profitable rows, labelled."""
    sales = (
        profitable_rows(summary)
        .groupBy("Brand")
        .agg(F.sum("TotalSalesDollars").alias("TotalSalesDollars"))
    )
    return _labelled_top(sales, "Brand", "TotalSalesDollars", k)


def purchase_pareto(summary: DataFrame, k: int = 10) -> DataFrame:
    """Top k vendors by share of purchase dollars, with totals and the running share.

    Shares are rounded to 2 places (halves to even) before they are ranked and summed."""
    totals = vendor_totals(summary)
    grand = totals.agg(F.sum("TotalPurchaseDollars").cast("double")).scalar()
    share = F.col("TotalPurchaseDollars").cast("double") / grand * F.lit(100.0)
    shares = totals.withColumn("PurchaseContribution", round_half_even(share, 2))
    top = top_k(
        shares,
        k,
        [F.col("PurchaseContribution").desc_nulls_last(), F.col("VendorName").asc()],
    )
    top = running_total(top, "PurchaseContribution", [F.col("rank")], "PurchaseCumulative")
    return top.select(
        "rank",
        "VendorName",
        "TotalPurchaseDollars",
        "GrossProfit",
        "TotalSalesDollars",
        "PurchaseContribution",
        "PurchaseCumulative",
    )


def procurement_concentration(summary: DataFrame, k: int = 10) -> DataFrame:
    """The top k vendors' shares plus one 'Other Vendors' row holding the rest of 100."""
    top = purchase_pareto(summary, k).select("rank", "VendorName", "PurchaseContribution", "PurchaseCumulative")
    other = top.agg(
        (F.coalesce(F.max("rank"), F.lit(0)) + 1).cast("int").alias("rank"),
        F.lit("Other Vendors").alias("VendorName"),
        (F.lit(100.0) - F.coalesce(F.max_by("PurchaseCumulative", "rank"), F.lit(0.0))).alias(
            "PurchaseContribution"
        ),
    )
    return top.select("rank", "VendorName", "PurchaseContribution").unionByName(other)


def order_size_terciles(summary: DataFrame) -> DataFrame:
    """Each profitable row labelled Small, Medium or Large by the tercile of its
    purchased quantity, with its unit purchase price.

    Bins are right-closed and include the minimum. The job fails when the minimum,
    both edges and the maximum are not all distinct."""
    p = profitable_rows(summary)
    edges = quantile_scalars(
        p, "TotalPurchaseQuantity", {"lo": 0.0, "e1": 1.0 / 3.0, "e2": 2.0 / 3.0, "hi": 1.0}
    )
    lo, e1, e2, hi = edges["lo"], edges["e1"], edges["e2"], edges["hi"]
    distinct = (lo < e1) & (e1 < e2) & (e2 < hi)
    qty = F.col("TotalPurchaseQuantity").cast("double")
    label = (
        F.when(~distinct, F.raise_error(F.lit("order-size tercile edges are not distinct")))
        .when(qty <= e1, F.lit("Small"))
        .when(qty <= e2, F.lit("Medium"))
        .otherwise(F.lit("Large"))
    )
    return p.select(
        "VendorNumber",
        "Brand",
        "TotalPurchaseQuantity",
        safe_double_ratio("TotalPurchaseDollars", "TotalPurchaseQuantity").alias("UnitPurchasePrice"),
        label.alias("OrderSize"),
    )


ORDER_SIZES = ("Small", "Medium", "Large")


def bulk_purchase_effect(summary: DataFrame) -> DataFrame:
    """Rows and unweighted mean unit purchase price per order-size tercile (three rows)."""
    t = order_size_terciles(summary)
    one = t.agg(
        *[
            agg
            for s in ORDER_SIZES
            for agg in (
                F.count_if(F.col("OrderSize") == s).alias(f"n_{s}"),
                F.avg(F.when(F.col("OrderSize") == s, F.col("UnitPurchasePrice"))).alias(f"u_{s}"),
            )
        ]
    )
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(s).alias("OrderSize"),
                        F.col(f"n_{s}").cast("long").alias("rows"),
                        F.col(f"u_{s}").alias("UnitPurchasePrice"),
                    )
                    for s in ORDER_SIZES
                ]
            )
        )
    )


def order_size_price_spread(summary: DataFrame) -> DataFrame:
    """Box-plot figures of unit purchase price within each order-size tercile."""
    return box_stats(order_size_terciles(summary), ["OrderSize"], "UnitPurchasePrice")


def low_turnover_vendors(summary: DataFrame, k: int = 10, below: float = 1.0) -> DataFrame:
    """The k vendors whose slow sellers (turnover < ``below``) turn over least on
    average, over profitable rows."""
    slow = (
        profitable_rows(summary)
        .where((F.col("StockTurnOver") < F.lit(below)) & F.col("VendorName").isNotNull())
        .groupBy("VendorName")
        .agg(unrounded_mean("StockTurnOver").alias("StockTurnOver"))
    )
    top = top_k(slow, k, [F.col("StockTurnOver").asc_nulls_last(), F.col("VendorName").asc()])
    return top.select("rank", "VendorName", "StockTurnOver")


def _unsold_value():
    return (
        (F.col("TotalPurchaseQuantity") - F.col("TotalSalesQuantity")).cast("decimal(20,0)")
        * F.col("PurchasePrice")
    )


def unsold_capital_by_vendor(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k vendors with the most purchase money tied up in unsold stock (oversold
    rows are negative and net off), over profitable rows, labelled."""
    unsold = (
        profitable_rows(summary)
        .where(F.col("VendorName").isNotNull())
        .groupBy("VendorName")
        .agg(F.sum(_unsold_value()).cast(MONEY_SUM).alias("UnsoldInventory"))
    )
    return _labelled_top(unsold, "VendorName", "UnsoldInventory", k)


def unsold_capital_total(summary: DataFrame) -> DataFrame:
    """Purchase money tied up in unsold stock over all profitable rows, labelled."""
    total = profitable_rows(summary).agg(
        F.sum(_unsold_value()).cast(MONEY_SUM).alias("UnsoldInventory")
    )
    return total.select("UnsoldInventory", compact_amount("UnsoldInventory").alias("label"))


def low_performing_vendors(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k vendor names with the lowest sales over the whole summary."""
    sales = (
        summary.where(F.col("VendorName").isNotNull())
        .groupBy("VendorName")
        .agg(F.sum("TotalSalesDollars").alias("TotalSalesDollars"))
    )
    top = top_k(sales, k, [F.col("TotalSalesDollars").asc_nulls_last(), F.col("VendorName").asc()])
    return top.select("rank", "VendorName", "TotalSalesDollars")


def vendor_profitability(summary: DataFrame) -> DataFrame:
    """Purchases, sales, profit and margin per vendor name over the whole summary."""
    totals = (
        summary.where(F.col("VendorName").isNotNull())
        .groupBy("VendorName")
        .agg(
            F.sum("TotalPurchaseDollars").alias("TotalPurchaseDollars"),
            F.sum("TotalSalesDollars").alias("TotalSalesDollars"),
            F.sum("GrossProfit").alias("GrossProfit"),
        )
    )
    return totals.withColumn(
        "ProfitMargin", safe_double_ratio("GrossProfit", "TotalSalesDollars") * F.lit(100.0)
    )


def top_frequencies(summary: DataFrame, k: int = 15) -> DataFrame:
    """The k most frequent vendor names and descriptions among profitable rows."""
    p = profitable_rows(summary)
    parts = []
    for column in ("VendorName", "Description"):
        counts = (
            p.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("count"))
        )
        top = top_k(counts, k, [F.col("count").desc(), F.col("value").asc()])
        parts.append(top.select(F.lit(column).alias("column"), "rank", "value", "count"))
    return parts[0].unionByName(parts[1])


SALES_QUANTILES = (0.15, 0.25, 0.5, 0.75, 0.85)


def sales_quantiles(summary: DataFrame, qs=SALES_QUANTILES) -> DataFrame:
    """Exact quantiles of TotalSalesDollars over profitable rows."""
    return exact_quantiles(profitable_rows(summary), "TotalSalesDollars", qs)


def margin_cohorts(summary: DataFrame, top_q: float = 0.75, low_q: float = 0.25) -> DataFrame:
    """Profitable rows tagged 'top' (sales at or above the ``top_q`` quantile) and 'low'
    (at or below the ``low_q`` quantile), with their profit margin; a row can be both."""
    p = profitable_rows(summary)
    limits = quantile_scalars(p, "TotalSalesDollars", {"top": top_q, "low": low_q})
    top, low = limits["top"], limits["low"]
    sales = F.col("TotalSalesDollars")
    tags = F.array_compact(
        F.array(F.when(sales >= top, F.lit("top")), F.when(sales <= low, F.lit("low")))
    )
    return p.select(
        F.explode(tags).alias("cohort"),
        F.col("ProfitMargin").cast("double").alias("ProfitMargin"),
    )


def cohort_margin_intervals(summary: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Confidence interval of the mean profit margin in the top and low sales cohorts."""
    return mean_confidence_interval(
        margin_cohorts(summary), "cohort", "ProfitMargin", ["top", "low"], confidence
    )


def cohort_margin_test(summary: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Welch's test of whether the top and low sales cohorts differ in mean margin."""
    return welch_t_test(margin_cohorts(summary), "cohort", "ProfitMargin", "top", "low", alpha)


def cohort_margin_histogram(summary: DataFrame, bins: int = 30) -> DataFrame:
    """Histograms of profit margin within the top and low sales cohorts."""
    return histogram(margin_cohorts(summary), ["cohort"], "ProfitMargin", bins)
