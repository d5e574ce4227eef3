"""Supplier, expiry and trend reports and the class and status summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import expiry_bucket
from stockflow.policy import DEFAULT_POLICY, Policy

CLASS_ORDER = ["A", "B", "C"]


def supplier_performance(staged: DataFrame, ordered: bool = True, with_usage_value: bool = False) -> DataFrame:
    """Per supplier (unknown ids included): distinct SKUs and mean, sample
    deviation and maximum lead time over SKU-weeks, fastest first (NULL last)
    when ``ordered``; if asked for, also the value of the usage sourced from it."""
    usage = [F.sum(F.col("qty_used") * F.col("unit_cost")).alias("usage_value")] if with_usage_value else []
    perf = staged.groupBy("supplier_id").agg(
        F.count_distinct("sku_id").alias("sku_count"),
        F.avg("lead_time_days").alias("avg_lead_time_days"),
        F.stddev_samp("lead_time_days").alias("lead_time_std_days"),
        F.max("lead_time_days").alias("max_lead_time_days"), *usage)
    return perf.orderBy(F.asc_nulls_last("avg_lead_time_days"), F.asc("supplier_id")) if ordered else perf


def expiry_risk(staged: DataFrame, as_of: Column, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stock at the analysis date with a parsed expiry date and positive stock:
    days left, the full stock value at risk and the age bucket."""
    days = F.datediff(F.col("expiry_date"), as_of).cast("long")
    return (staged.where((F.col("week_start_date") == as_of) & F.col("expiry_date").isNotNull()
                         & (F.col("ending_stock") > 0))
            .select("sku_id", "sku_name", "category", "warehouse_id",
                    F.col("ending_stock").alias("current_stock"), "expiry_date",
                    days.alias("days_to_expiry"),
                    F.col("stock_value").alias("potential_loss_value"),
                    expiry_bucket(days, p.expiry_edges, p.expiry_labels).alias("expiry_bucket")))


def weekly_trend(staged: DataFrame, ordered: bool = True) -> DataFrame:
    """National totals per week (in date order when ``ordered``). The staged
    fact has one row per SKU-week, so the active SKU count is a plain row
    count (no distinct aggregation)."""
    trend = staged.groupBy("week_start_date").agg(
        F.sum("qty_used").alias("total_qty_used"),
        F.sum("qty_received").alias("total_qty_received"),
        F.sum("stock_value").alias("total_stock_value"),
        F.sum("is_stockout").cast("long").alias("stockout_sku_count"),
        F.count(F.lit(1)).alias("active_sku_count"))
    return trend.orderBy("week_start_date") if ordered else trend


def abc_summary(abc: DataFrame) -> DataFrame:
    """SKU count and usage value per ABC class with their shares, ordered A, B, C."""
    totals = abc.agg(F.count(F.lit(1)).alias("n"), F.sum("usage_value").alias("v"))
    n_all, v_all = totals.select("n").scalar(), totals.select("v").scalar()
    return (abc.groupBy("abc_class").agg(F.count(F.lit(1)).alias("sku_count"),
                                         F.sum("usage_value").alias("usage_value"))
            .withColumn("sku_share", F.col("sku_count") / n_all)
            .withColumn("value_share", F.try_divide(F.col("usage_value"), F.nullif(v_all, F.lit(0.0))))
            .orderBy("abc_class"))


def stock_status_summary(status: DataFrame) -> DataFrame:
    """Number of SKUs per stock status."""
    return status.groupBy("stock_status").agg(F.count(F.lit(1)).alias("sku_count")).orderBy("stock_status")
