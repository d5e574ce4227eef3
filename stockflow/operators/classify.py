"""ABC (Pareto) classes, slow movers and stock status over a per-SKU frame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.ordered import descending_order, exact_quantile
from stockflow.policy import DEFAULT_POLICY, Policy


def abc_class(share: Column, p: Policy = DEFAULT_POLICY) -> Column:
    """A, B or C by the cumulative share of usage value."""
    return F.when(share <= p.abc_a, "A").when(share <= p.abc_b, "B").otherwise("C")


def abc_classes(sku: DataFrame, p: Policy = DEFAULT_POLICY, value: str = "total_value_used",
                grand_total: float | None = None, rank: str | None = None) -> DataFrame:
    """Add ``cum_pct_value`` and ``abc_class``, and under the name ``rank`` the
    SKU's place in that order.

    SKUs are ordered by usage value (NULL as 0) descending, ties by sku_id; the
    running share includes the SKU itself, so the SKU crossing the A cut-off is
    B and a lone SKU is C. A zero grand total gives a NULL share and class C.
    ``grand_total`` may be passed when already known (e.g. observed while the
    frame was written); otherwise it is a scalar subquery.
    """
    usage = F.coalesce(F.col(value), F.lit(0.0))
    if grand_total is None:
        grand_total = sku.agg(F.sum(usage)).scalar()
    elif not isinstance(grand_total, Column):
        grand_total = F.lit(float(grand_total))
    with_running = descending_order(sku.withColumn("_usage_value", usage), "_usage_value", "sku_id", rank, "_running")
    share = F.try_divide(F.col("_running"), F.nullif(grand_total, F.lit(0.0)))
    return (with_running.withColumn("cum_pct_value", share)
            .withColumn("abc_class", abc_class(F.col("cum_pct_value"), p))
            .drop("_running", "_usage_value"))


def abc_classification(sku: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """sku_id, usage_value, cum_pct_value, abc_class."""
    return (abc_classes(sku, p)
            .select("sku_id", F.coalesce(F.col("total_value_used"), F.lit(0.0)).alias("usage_value"),
                    "cum_pct_value", "abc_class"))


def slow_threshold(sku: DataFrame, p: Policy = DEFAULT_POLICY):
    """The slow-mover threshold as a number (a few small jobs): the interpolated
    ``slow_quantile`` of the SKUs' mean weekly usage."""
    return exact_quantile(sku, "avg_weekly_demand", p.slow_quantile)


def slow_mover_flag(sku: DataFrame, p: Policy = DEFAULT_POLICY,
                    threshold: Column | None = None) -> DataFrame:
    """is_slow_mover: mean usage at or below the interpolated ``slow_quantile``
    of all SKUs' mean usage and current stock above ``slow_multiple`` x the
    reorder point. Any NULL makes it false; never NULL. ``threshold`` may be
    passed when already computed."""
    if threshold is None:
        threshold = F.lit(slow_threshold(sku, p)).cast("double")
    slow = ((F.col("avg_weekly_demand") <= threshold)
            & (F.col("current_stock") > F.col("reorder_point") * F.lit(p.slow_multiple)))
    return sku.withColumn("is_slow_mover", F.coalesce(slow, F.lit(False)))


def stock_status(sku: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Understock below the reorder point, Overstock above overstock_multiple x
    it, else Optimal (including NULL on either side). Both tests are strict."""
    cur, rop = F.col("current_stock"), F.col("reorder_point")
    return sku.withColumn("stock_status",
                          F.when(cur < rop, "Understock")
                          .when(cur > rop * F.lit(p.overstock_multiple), "Overstock")
                          .otherwise("Optimal"))


def xyz_classes(sku: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``demand_cv`` (sample deviation / mean of weekly usage) and
    ``xyz_class``: X for steady demand (cv at most the first edge), Y up to the
    second, Z above it or when the variability is unknown (no usage, or a
    single week)."""
    cv = F.try_divide(F.col("demand_std"), F.nullif(F.col("avg_weekly_demand"), F.lit(0.0)))
    x_edge, y_edge = p.xyz_edges
    return (sku.withColumn("demand_cv", cv)
            .withColumn("xyz_class", F.when(F.col("demand_cv") <= x_edge, "X")
                        .when(F.col("demand_cv") <= y_edge, "Y").otherwise("Z")))


def abc_xyz_matrix(classified: DataFrame) -> DataFrame:
    """SKU count and usage value per (ABC, XYZ) cell."""
    return (classified.groupBy("abc_class", "xyz_class")
            .agg(F.count(F.lit(1)).alias("sku_count"),
                 F.sum(F.coalesce(F.col("total_value_used"), F.lit(0.0))).alias("usage_value"))
            .orderBy("abc_class", "xyz_class"))
