"""The tables behind the BI dashboard pages, over the SKU dimension and the fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import days_band
from stockflow.operators.classify import abc_class
from stockflow.policy import DEFAULT_POLICY, Policy


def executive_kpis(summary: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row: SKUs with a row at the last week, inventory value at that week,
    share of all SKUs understocked and SKUs with under ``urgent_days`` of stock.

    ``summary`` is the SKU dimension carrying ``_at_last``."""
    dos = F.col("days_of_stock_remaining")
    return summary.agg(
        F.count_if(F.col("_at_last")).alias("active_skus"),
        F.sum(F.col("current_stock") * F.col("unit_cost")).alias("inventory_value"),
        (F.count_if(F.col("stock_status") == "Understock") / F.count(F.lit(1))).alias("understock_share"),
        F.count_if(dos.isNotNull() & (dos < p.urgent_days)).alias("urgent_skus"))


def stock_health(summary: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """SKU counts by stock status and days-of-stock band."""
    return (summary.groupBy("stock_status",
                            days_band("days_of_stock_remaining", p.dos_edges).alias("dos_band"))
            .agg(F.count(F.lit(1)).alias("sku_count"))
            .orderBy("stock_status", "dos_band"))


def pareto_curve(abc: DataFrame, n_skus: int) -> DataFrame:
    """SKUs in usage-value order (descending, ties by sku_id) with their rank,
    cumulative value share, cumulative SKU share and class. ``abc`` is the ABC
    classification with ``value_rank``, the place in the order that gave it."""
    return abc.select("sku_id", "value_rank", "usage_value", "cum_pct_value",
                      (F.col("value_rank") / F.lit(n_skus)).alias("cum_pct_skus"), "abc_class")


def pareto_top_k(usage: DataFrame, total: Column, k: int, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """The k SKUs of highest ``usage_value``; ties broken by sku_id, shares of the
    ``total`` over all SKUs. Every task hands on its k best rows at most, so nothing
    is sorted as a whole, and the running share is over k rows."""
    order = [F.desc("usage_value"), F.asc("sku_id")]
    so_far = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.try_divide(F.sum("usage_value").over(so_far), F.nullif(total, F.lit(0.0)))
    return (usage.orderBy(*order).limit(k)
            .select("sku_id", F.row_number().over(Window.orderBy(*order)).cast("long").alias("value_rank"), "usage_value",
                    share.alias("cum_pct_value"), abc_class(share, p).alias("abc_class"))
            .orderBy("value_rank"))


def replenishment_plan(summary: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Understocked SKUs with the EOQ as order size, coverage and urgency,
    lowest coverage first. Open orders are not considered."""
    dos = F.col("days_of_stock_remaining")
    return (summary.where(F.col("stock_status") == "Understock")
            .select("sku_id", "sku_name", "supplier_id", "current_stock", "reorder_point",
                    F.col("eoq").alias("suggested_order_qty"),
                    F.try_divide(F.col("current_stock"), F.nullif(F.col("reorder_point"), F.lit(0.0)))
                    .alias("coverage_ratio"),
                    "days_of_stock_remaining",
                    F.coalesce(dos.isNotNull() & (dos < p.urgent_days), F.lit(False)).alias("is_urgent"))
            .orderBy(F.asc_nulls_last("coverage_ratio"), "sku_id"))


def dead_stock(summary: DataFrame) -> DataFrame:
    """SKUs holding stock at the last week with no usage in the last weeks,
    with the capital tied up at the SKU's latest non-NULL cost."""
    return (summary.where((F.col("current_stock") > 0) & ~F.col("_recent_usage"))
            .select("sku_id", "category", "current_stock",
                    (F.col("current_stock") * F.col("unit_cost")).alias("stock_value"),
                    "last_usage_week"))


def idle_capital(summary: DataFrame) -> DataFrame:
    """Capital in dead and slow stock by category. A SKU both dead and slow
    counts once, as dead."""
    dead = (F.col("current_stock") > 0) & ~F.col("_recent_usage")
    idle = F.when(dead, "dead").when(F.col("is_slow_mover"), "slow")
    return (summary.withColumn("idle_type", idle).where(F.col("idle_type").isNotNull())
            .groupBy("category", "idle_type")
            .agg(F.count(F.lit(1)).alias("sku_count"),
                 F.sum(F.col("current_stock") * F.col("unit_cost")).alias("idle_value"))
            .orderBy("category", "idle_type"))


def expiry_aging(risk: DataFrame) -> DataFrame:
    """Rows, quantity and potential loss per expiry bucket and category."""
    return (risk.groupBy("expiry_bucket", "category")
            .agg(F.count(F.lit(1)).alias("sku_count"), F.sum("current_stock").alias("total_qty"),
                 F.sum("potential_loss_value").alias("potential_loss_value"))
            .orderBy("expiry_bucket", "category"))


def supplier_ranking(perf: DataFrame, supplier_master: DataFrame) -> DataFrame:
    """Speed rank (mean lead time) and consistency rank (lead-time deviation).

    Equal values share a rank; NULL ranks after every non-NULL value. The
    frame has one row per supplier, so the ordered windows are small."""
    speed = Window.orderBy(F.asc_nulls_last("avg_lead_time_days"))
    steady = Window.orderBy(F.asc_nulls_last("lead_time_std_days"))
    names = supplier_master.select("supplier_id", "supplier_name")
    return (perf.join(names, "supplier_id", "left")
            .select("supplier_id", "supplier_name", "avg_lead_time_days", "lead_time_std_days",
                    F.rank().over(speed).cast("int").alias("speed_rank"),
                    F.rank().over(steady).cast("int").alias("consistency_rank")))


def supplier_scorecard(perf: DataFrame, supplier_master: DataFrame) -> DataFrame:
    """Supplier performance (with ``usage_value``) and master data; suppliers
    unknown to the master keep NULL master columns."""
    master = supplier_master.select("supplier_id", "supplier_name", "country_code", "is_active")
    return (perf.join(master, "supplier_id", "left")
            .select("supplier_id", "supplier_name", "country_code", "is_active", "sku_count",
                    "avg_lead_time_days", "lead_time_std_days", "max_lead_time_days", "usage_value"))


def demand_moving_average(staged: DataFrame, weeks: int = 4) -> DataFrame:
    """Weekly usage per SKU with a trailing moving average over ``weeks``
    calendar weeks (a RANGE frame on the day number, so missing weeks shrink
    the window instead of reaching further back)."""
    day = F.unix_date(F.col("week_start_date"))
    trailing = Window.partitionBy("sku_id").orderBy(day).rangeBetween(-7 * (weeks - 1), 0)
    return staged.select("sku_id", "week_start_date", "qty_used",
                         F.avg("qty_used").over(trailing).alias(f"moving_avg_{weeks}w"))


def category_month_heatmap(staged: DataFrame) -> DataFrame:
    """Total usage by category and calendar month of the week's Monday, all years."""
    return (staged.groupBy("category", F.month("week_start_date").alias("month"))
            .agg(F.coalesce(F.sum("qty_used"), F.lit(0.0)).alias("total_qty_used"))
            .orderBy("category", "month"))


FACT_MEASURES = {
    "total_qty_used": lambda: F.sum("qty_used"),
    "total_qty_received": lambda: F.sum("qty_received"),
    "total_value_used": lambda: F.sum(F.col("qty_used") * F.col("unit_cost")),
    "total_stock_value": lambda: F.sum("stock_value"),
    "stockout_weeks": lambda: F.sum("is_stockout").cast("long"),
    "sku_count": lambda: F.count_distinct("sku_id"),
    "rows": lambda: F.count(F.lit(1)),
}


def star_slice(fact: DataFrame, by: list[str], measures: list[str], sku: DataFrame | None = None,
               supplier: DataFrame | None = None, where: Column | None = None) -> DataFrame:
    """Fact measures filtered and grouped by attributes of the fact or of its
    dimensions, as the BI relationships (SKU, supplier, week) allow.

    ``sku`` and ``supplier`` are dimension frames keyed by sku_id and
    supplier_id; only the attributes named in ``by`` (or used by ``where``)
    survive column pruning, and the joins are left joins so that facts with
    unknown keys keep a NULL attribute group. Measures come from
    ``FACT_MEASURES``."""
    df = fact
    for dim, key in ((sku, "sku_id"), (supplier, "supplier_id")):
        if dim is not None:
            extra = [c for c in dim.columns if c != key and c not in fact.columns]
            df = df.join(dim.select(key, *extra), key, "left")
    if where is not None:
        df = df.where(where)
    return df.groupBy(*by).agg(*[FACT_MEASURES[m]().alias(m) for m in measures])


def usage_by_supplier_country(staged: DataFrame, supplier_master: DataFrame) -> DataFrame:
    """Star-schema slice: usage and usage value by supplier country and category
    (each row's own supplier; unknown suppliers form the NULL country)."""
    return (star_slice(staged, ["country_code", "category"], ["total_qty_used", "total_value_used", "sku_count"],
                       supplier=supplier_master.select("supplier_id", "country_code"))
            .orderBy(F.asc_nulls_last("country_code"), "category"))


def warehouse_weekly_stock_value(staged: DataFrame) -> DataFrame:
    """Stock value, rows and stockouts per warehouse (as loaded) and week."""
    return (staged.groupBy("warehouse_id", "week_start_date")
            .agg(F.sum("stock_value").alias("stock_value"), F.count(F.lit(1)).alias("sku_count"),
                 F.sum("is_stockout").cast("long").alias("stockout_count"))
            .orderBy("warehouse_id", "week_start_date"))


def stockout_trend_by_category(staged: DataFrame) -> DataFrame:
    """Weekly stockout rate per category."""
    return (staged.groupBy("category", "week_start_date")
            .agg(F.count(F.lit(1)).alias("active_skus"),
                 F.sum("is_stockout").cast("long").alias("stockout_skus"))
            .withColumn("stockout_rate", F.col("stockout_skus") / F.col("active_skus"))
            .orderBy("category", "week_start_date"))


def category_summary(summary: DataFrame) -> DataFrame:
    """Per category: SKUs, inventory value, usage value, understocked SKUs and stockout weeks."""
    return (summary.groupBy("category").agg(
        F.count(F.lit(1)).alias("sku_count"),
        F.sum(F.col("current_stock") * F.col("unit_cost")).alias("inventory_value"),
        F.sum("total_value_used").alias("usage_value"),
        F.count_if(F.col("stock_status") == "Understock").alias("understock_skus"),
        F.sum("weeks_stockout_count").cast("long").alias("stockout_weeks"))
        .orderBy("category"))


def stock_as_of_week(staged_raw: DataFrame, as_of) -> DataFrame:
    """Each SKU's latest recorded stock at or before ``as_of``."""
    return (staged_raw.where(F.col("week_start_date") <= F.lit(as_of))
            .groupBy("sku_id")
            .agg(F.max_by(F.struct("week_start_date", "ending_stock"), "week_start_date").alias("_s"))
            .select("sku_id", F.col("_s.week_start_date").alias("stock_week"),
                    F.col("_s.ending_stock").alias("ending_stock")))


def stock_age_profile(summary: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stock on hand at the analysis date by weeks since the SKU's last receipt:
    SKUs, quantity and value per age band ('0-4', '5-13', '14-26', '27-52',
    '52+' with the default edges, and 'no receipt' when the SKU never received
    stock in the feed). Only SKUs with positive current stock count."""
    age = F.col("_last_receipt_age")
    edges = list(p.age_edges)
    band = F.when(age.isNull(), "no receipt").when(age <= edges[0], f"0-{edges[0]}")
    for lo, hi in zip(edges, edges[1:]):
        band = band.when(age <= hi, f"{lo + 1}-{hi}")
    band = band.otherwise(f"{edges[-1]}+")
    return (summary.where(F.col("current_stock") > 0)
            .groupBy(band.alias("age_band"))
            .agg(F.count(F.lit(1)).alias("sku_count"), F.sum("current_stock").alias("stock_qty"),
                 F.sum(F.col("current_stock") * F.col("unit_cost")).alias("stock_value"))
            .orderBy("age_band"))
