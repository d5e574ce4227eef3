"""Per-SKU statistics and replenishment metrics.

Demand is *recorded usage*: weeks out of stock record less usage than was
asked for, so the metrics understate true demand. Safety stock ignores lead-time
variance; EOQ ignores the minimum order; turnover is not annualised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import latest_non_null
from stockflow.operators.classify import abc_classes, slow_mover_flag, slow_threshold, stock_status
from stockflow.operators.staging import last_date, resolve_category
from stockflow.policy import DEFAULT_POLICY, Policy
from stockflow.session import materialize_observed

STATISTIC_COLUMNS = [
    "sku_id", "sku_name", "category", "warehouse_id", "supplier_id", "unit_cost",
    "avg_weekly_demand", "demand_std", "lead_time_avg_days", "lead_time_std_days",
    "total_qty_used", "total_value_used", "weeks_stockout_count", "weeks_recorded",
    "avg_stock_level",
]

SUMMARY_COLUMNS = STATISTIC_COLUMNS + [
    "current_stock", "lead_time_weeks", "safety_stock", "reorder_point", "eoq",
    "turnover_ratio", "days_of_stock_remaining", "abc_class", "cum_pct_value",
    "is_slow_mover", "stock_status",
]


def _statistics(with_current: Column | None) -> list[Column]:
    aggs = [
        latest_non_null("sku_name").alias("sku_name"),
        latest_non_null("category").alias("category"),
        latest_non_null("warehouse_id").alias("warehouse_id"),
        latest_non_null("supplier_id").alias("supplier_id"),
        latest_non_null("unit_cost").alias("unit_cost"),
        F.avg("qty_used").alias("avg_weekly_demand"),
        F.stddev_samp("qty_used").alias("demand_std"),
        F.avg("lead_time_days").alias("lead_time_avg_days"),
        F.stddev_samp("lead_time_days").alias("lead_time_std_days"),
        F.sum("qty_used").alias("total_qty_used"),
        F.sum(F.col("qty_used") * F.col("unit_cost")).alias("total_value_used"),
        F.sum("is_stockout").cast("long").alias("weeks_stockout_count"),
        F.count(F.lit(1)).alias("weeks_recorded"),
        F.avg("ending_stock").alias("avg_stock_level"),
    ]
    if with_current is not None:
        at_last = F.col("week_start_date") == with_current
        # Exactly one staged row per SKU can sit at the analysis date.
        aggs.append(F.max(F.when(at_last, F.col("ending_stock"))).alias("current_stock"))
    return aggs


def sku_statistics(staged: DataFrame) -> DataFrame:
    """Per SKU: latest non-NULL attributes, usage and lead-time mean and sample
    deviation, totals, stockout weeks, weeks recorded and mean ending stock."""
    return staged.groupBy("sku_id").agg(*_statistics(None)).select(STATISTIC_COLUMNS)


def sku_statistics_with_current(staged: DataFrame, as_of: Column | None = None) -> DataFrame:
    """sku_statistics plus ``current_stock`` (ending stock at the global last
    week, NULL for a SKU missing that week) in the same single aggregation.

    ``as_of`` is the analysis date; pass ``last_date(raw_feed)`` so that the
    date comes from one column of the scan instead of the staged plan.
    """
    at = last_date(staged) if as_of is None else as_of
    return staged.groupBy("sku_id").agg(*_statistics(at))


def current_stock(staged: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Stock on hand per SKU at the analysis date. A SKU's own latest row never
    substitutes for a missing last week."""
    at = last_date(staged) if as_of is None else as_of
    return staged.groupBy("sku_id").agg(
        F.max(F.when(F.col("week_start_date") == at, F.col("ending_stock"))).alias("current_stock"))


def with_safety_stock(sku: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """lead_time_weeks = mean lead days / 7; safety_stock = z x usage deviation
    (NULL taken as 0) x sqrt(lead weeks)."""
    lead_weeks = F.col("lead_time_avg_days") / F.lit(7.0)
    return (sku.withColumn("lead_time_weeks", lead_weeks)
            .withColumn("safety_stock", F.lit(p.z) * F.coalesce(F.col("demand_std"), F.lit(0.0))
                        * F.sqrt(F.col("lead_time_weeks"))))


def with_reorder_point(sku: DataFrame) -> DataFrame:
    """reorder_point = mean weekly usage x lead weeks + safety stock."""
    return sku.withColumn(
        "reorder_point",
        F.col("avg_weekly_demand") * F.col("lead_time_weeks") + F.coalesce(F.col("safety_stock"), F.lit(0.0)))


def with_eoq(sku: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """eoq = sqrt(2 x weekly usage x weeks per year x ordering cost / (unit cost x
    holding rate)); NULL at zero or NULL cost. Unrounded."""
    annual = F.lit(2.0) * F.col("avg_weekly_demand") * F.lit(float(p.weeks_per_year)) * F.lit(p.ordering_cost)
    holding = F.col("unit_cost") * F.lit(p.holding_rate)
    return sku.withColumn("eoq", F.sqrt(F.try_divide(annual, F.nullif(holding, F.lit(0.0)))))


def category_cost_order_quantity(sku: DataFrame, category_costs: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """The order quantity at each category's own costs (the policy's where a
    category has none), its yearly cost, and that of the flat-cost quantity."""
    costs = category_costs.select(F.lower(F.trim("category")).alias("_category"), F.col("ordering_cost").alias("_order"),
                                  F.col("holding_rate").alias("_rate"))
    demand, holding = F.col("avg_weekly_demand") * p.weeks_per_year, F.col("unit_cost") * F.col("holding_rate")
    yearly = lambda q: (F.try_divide(demand, F.nullif(F.col(q), F.lit(0.0))) * F.col("ordering_cost")
                        + F.col(q) / 2 * holding)
    return (with_eoq(sku, p).withColumnRenamed("eoq", "_flat")
            .join(costs, F.lower(F.trim("category")) == F.col("_category"), "left")
            .withColumn("ordering_cost", F.coalesce("_order", F.lit(p.ordering_cost)))
            .withColumn("holding_rate", F.coalesce("_rate", F.lit(p.holding_rate)))
            .withColumn("eoq", F.sqrt(F.try_divide(2 * demand * F.col("ordering_cost"), F.nullif(holding, F.lit(0.0)))))
            .select("sku_id", "category", "ordering_cost", "holding_rate", "eoq",
                    yearly("eoq").alias("yearly_cost"), yearly("_flat").alias("flat_yearly_cost")))


def reorder_point_backtest_gap(staged: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Runs of a SKU's recorded weeks below its reorder point, the stockout weeks
    in them, and how many weeks ahead of the first one stock fell below it.

    The reorder point comes from windows over the SKU's weeks, so the fact is
    read once and not joined with itself.
    """
    sku = Window.partitionBy("sku_id")
    below = F.coalesce(F.col("ending_stock") < F.col("reorder_point"), F.lit(False))
    stockout = F.col("ending_stock") == 0
    rows = with_reorder_point(with_safety_stock(staged.select(
        "sku_id", "week_start_date", "ending_stock", F.avg("qty_used").over(sku).alias("avg_weekly_demand"),
        F.stddev_samp("qty_used").over(sku).alias("demand_std"), F.avg("lead_time_days").over(sku).alias("lead_time_avg_days")), p))
    return (rows.withColumn("_below", below)
            .withColumn("_run", F.count_if(~F.col("_below")).over(sku.orderBy("week_start_date"))).where("_below")
            .groupBy("sku_id", "_run")
            .agg(F.min("week_start_date").alias("week_start_date"), F.min_by("ending_stock", "week_start_date").alias("ending_stock"),
                 F.max("reorder_point").alias("reorder_point"), F.count(F.lit(1)).alias("weeks_below"),
                 F.count_if(stockout).alias("stockout_weeks"), F.min(F.when(stockout, F.col("week_start_date"))).alias("first_stockout_week"))
            .drop("_run").withColumn("warning_weeks", (F.datediff("first_stockout_week", "week_start_date") / 7).cast("int")))


def with_turnover(sku: DataFrame) -> DataFrame:
    """turnover_ratio = total usage / mean ending stock over the whole history."""
    return sku.withColumn("turnover_ratio",
                          F.try_divide(F.col("total_qty_used"), F.nullif(F.col("avg_stock_level"), F.lit(0.0))))


def with_days_of_stock(sku: DataFrame) -> DataFrame:
    """days_of_stock_remaining = current stock / (mean weekly usage / 7)."""
    daily = F.col("avg_weekly_demand") / F.lit(7.0)
    return sku.withColumn("days_of_stock_remaining",
                          F.try_divide(F.col("current_stock"), F.nullif(daily, F.lit(0.0))))


def replenishment_metrics(sku: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Safety stock, reorder point, EOQ, turnover and days of stock, in one projection."""
    return (sku.transform(lambda d: with_safety_stock(d, p))
            .transform(with_reorder_point)
            .transform(lambda d: with_eoq(d, p))
            .transform(with_turnover)
            .transform(with_days_of_stock))


def _written_statistics(staged: DataFrame, usage: Column):
    """Per-SKU statistics, written once, with what the same scan tells about each
    SKU's last weeks. Current stock needs the analysis date, which needs no job of
    its own: the aggregation keeps each SKU's own last week and its ending stock,
    the write observes the greatest of those weeks, and only SKUs whose last week
    it is have a current stock."""
    per_sku = staged.groupBy("sku_id").agg(
        *_statistics(None),
        F.max("week_start_date").alias("_own_last_week"),
        F.max_by("ending_stock", "week_start_date").alias("_own_last_stock"),
        F.max(F.when(F.col("qty_received") > 0, F.col("week_start_date"))).alias("_last_receipt_week"),
        F.max(F.when(F.col("qty_used") > 0, F.col("week_start_date"))).alias("last_usage_week"))
    written, info = materialize_observed(per_sku, "sku-statistics", total=F.sum(usage), last_date=F.max("_own_last_week"))
    at_last = F.coalesce(F.col("_own_last_week") == F.lit(info["last_date"]), F.lit(False))
    stats = written.select(*STATISTIC_COLUMNS, F.when(at_last, F.col("_own_last_stock")).alias("current_stock"),
                           at_last.alias("_at_last"), "_last_receipt_week", "last_usage_week")
    return stats, info


def sku_dimension(staged: DataFrame, columns: Sequence[str], p: Policy = DEFAULT_POLICY,
                  sku_master: DataFrame | None = None) -> DataFrame:
    """``columns`` of the SKU dimension, from one scan of the fact.

    Only what they need is computed: the order of all SKUs by value for
    ``abc_class`` and ``cum_pct_value``, the slow-mover threshold for
    ``is_slow_mover``. Given the SKU master, it sets the category on the per-SKU
    rows; the fact itself may then carry the feed's text. Besides the columns of
    ``sku_summary`` there are ``last_usage_week``, and for reports ``_at_last`` (has a
    row at the analysis date), ``_recent_usage`` (used stock in the last
    ``dead_weeks`` weeks) and ``_last_receipt_age`` (whole weeks since the last receipt).
    """
    usage = F.coalesce(F.col("total_value_used"), F.lit(0.0))
    sku, info = _written_statistics(staged, usage)
    last = F.lit(info["last_date"])
    sku = (sku.withColumn("_recent_usage", F.coalesce(F.col("last_usage_week") > F.date_sub(last, 7 * p.dead_weeks), F.lit(False)))
           .withColumn("_last_receipt_age", (F.datediff(last, "_last_receipt_week") / 7).cast("int")))
    if sku_master is not None and "category" in columns:
        sku = resolve_category(sku, sku_master)
    threshold = F.lit(slow_threshold(sku, p)).cast("double") if "is_slow_mover" in columns else None
    if {"abc_class", "cum_pct_value"} & set(columns):
        sku = abc_classes(sku, p, grand_total=F.lit(info["total"]).cast("double"))
    sku = stock_status(replenishment_metrics(sku, p), p)
    if threshold is not None:
        sku = slow_mover_flag(sku, p, threshold=threshold)
    return sku.select(*columns)


def sku_summary(staged: DataFrame, p: Policy = DEFAULT_POLICY, sku_master: DataFrame | None = None) -> DataFrame:
    """The 26-column SKU dimension: attributes, statistics, current stock,
    replenishment metrics, ABC class, slow-mover flag and stock status."""
    return sku_dimension(staged, SUMMARY_COLUMNS, p, sku_master)
