"""Staging of the weekly snapshot feed.

The feed holds one row per SKU per week *as loaded*: exact repeats, corrected
re-sends with a later ``loaded_at`` and rows loaded weeks late. The staged fact
keeps, for every (sku_id, week_start_date), the version with the greatest
``loaded_at``; all measures are copied unchanged, bad values included.

Skew: one (SKU, week) may arrive as a huge group of exact copies. The dedup
is a row_number() = 1 window, which Spark plans with a *partial* group limit
before the shuffle: each map task keeps only its newest row per SKU-week, so
copies collapse before they are exchanged and no task receives a hot group.
Later per-SKU aggregations shuffle only partially aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import is_stockout, latest_non_null, parse_iso_date

KEY = ["sku_id", "week_start_date"]

STAGED_COLUMNS = [
    "week_start_date", "sku_id", "sku_name", "category", "warehouse_id", "supplier_id",
    "beginning_stock", "qty_received", "qty_used", "ending_stock", "unit_cost",
    "lead_time_days", "min_order_qty", "expiry_date", "stock_value", "is_stockout",
]

RAW_COLUMNS = [
    "week_start_date", "sku_id", "sku_name", "category", "warehouse_id", "supplier_id",
    "beginning_stock", "qty_received", "qty_used", "ending_stock", "unit_cost",
    "lead_time_days", "min_order_qty", "expiry_date", "loaded_at",
]


def latest_versions(raw: DataFrame) -> DataFrame:
    """One row per (sku_id, week_start_date): the row with the greatest loaded_at.

    Rows equal in key and loaded_at are exact copies, so the pick is unique.
    """
    newest = Window.partitionBy(*KEY).orderBy(F.col("loaded_at").desc())
    return (raw.withColumn("_version", F.row_number().over(newest))
            .where(F.col("_version") == 1)
            .drop("_version"))


def daily_loads(raw: DataFrame, last: int) -> list[DataFrame]:
    """The feed cut by day of loading, oldest first: the ``last`` days one by one,
    after one frame with all that came before."""
    day = F.col("loaded_at").cast("date")
    days = sorted(r[0] for r in raw.select(day.alias("day")).distinct().orderBy(F.desc("day")).limit(last + 1).collect())
    starts = [F.lit(d.isoformat()).cast("timestamp_ntz") for d in days[1:]]
    return [raw.where((F.lit(True) if since is None else F.col("loaded_at") >= since)
                      & (F.lit(True) if until is None else F.col("loaded_at") < until))
            for since, until in zip([None, *starts], [*starts, None])]


def resolve_category(df: DataFrame, sku_master: DataFrame | None) -> DataFrame:
    """category := the SKU master's clean category, else the feed's text trimmed."""
    trimmed = F.trim(F.col("category"))
    if sku_master is None:
        return df.withColumn("category", trimmed)
    master = sku_master.select("sku_id", F.col("category").alias("_master_category"))
    return (df.join(master, "sku_id", "left")
            .withColumn("category", F.coalesce(F.col("_master_category"), trimmed))
            .drop("_master_category"))


def stage_snapshots(raw: DataFrame, sku_master: DataFrame | None = None) -> DataFrame:
    """The typed, deduplicated weekly fact (16 columns).

    expiry_date is parsed from trimmed ``yyyy-MM-dd`` text, else NULL;
    stock_value = ending_stock x unit_cost; is_stockout = 1 only when ending
    stock is exactly 0. No row is dropped for bad values.
    """
    staged = resolve_category(latest_versions(raw), sku_master)
    return staged.select(
        "week_start_date", "sku_id", "sku_name", "category", "warehouse_id", "supplier_id",
        "beginning_stock", "qty_received", "qty_used", "ending_stock", "unit_cost",
        "lead_time_days", "min_order_qty",
        parse_iso_date("expiry_date").alias("expiry_date"),
        (F.col("ending_stock") * F.col("unit_cost")).alias("stock_value"),
        is_stockout("ending_stock").alias("is_stockout"),
    )


def dense_weeks(rows: DataFrame, measures: list[str], until: Column | None = None) -> DataFrame:
    """``sku_id``, ``week_start_date`` and ``measures`` for every week from a SKU's first
    one to its last, or to ``until``; measures of missing weeks are NULL.

    Each row adds the missing weeks between itself and the SKU's next row, so the
    fact is read once and not joined with a calendar."""
    week = F.col("week_start_date")
    following = F.lead(week).over(Window.partitionBy("sku_id").orderBy(week))
    last = F.coalesce(F.date_sub("_following", 7), week if until is None else F.greatest(until, week))
    return (rows.select("sku_id", week, *measures, following.alias("_following"))
            .select("sku_id", week.alias("_recorded"), *measures,
                    F.explode(F.sequence(week, last, F.expr("INTERVAL 7 DAYS"))).alias("week_start_date"))
            .select("sku_id", "week_start_date",
                    *(F.when(week == F.col("_recorded"), F.col(m)).alias(m) for m in measures)))


def as_of_date(feed: DataFrame) -> DataFrame:
    """One row: ``last_date``, the greatest week in the feed. The clock never enters."""
    return feed.agg(F.max("week_start_date").alias("last_date"))


def last_date(feed: DataFrame):
    """The analysis date as a scalar subquery column, evaluated once per query."""
    return as_of_date(feed).scalar()


def snapshot_as_known_at(raw: DataFrame, known_at: dt.datetime) -> DataFrame:
    """The fact as it was known at ``known_at``: later loads and corrections ignored."""
    known = raw.where(F.col("loaded_at") <= F.lit(known_at.isoformat(sep=" ")).cast("timestamp_ntz"))
    return latest_versions(known).select(
        "sku_id", "week_start_date", "qty_used", "ending_stock", "loaded_at")


def latest_sku_attributes(staged_raw: DataFrame) -> DataFrame:
    """Per SKU, each attribute's latest non-NULL value over the deduplicated
    weeks; category is the feed's text trimmed, keeping its case."""
    return (staged_raw.groupBy("sku_id").agg(
        latest_non_null("sku_name").alias("sku_name"),
        F.trim(latest_non_null("category")).alias("category"),
        latest_non_null("warehouse_id").alias("warehouse_id"),
        latest_non_null("supplier_id").alias("supplier_id"),
        latest_non_null("unit_cost").alias("unit_cost"),
        latest_non_null("min_order_qty").alias("min_order_qty"),
        F.max("week_start_date").alias("last_week"),
    ))
