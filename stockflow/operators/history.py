"""How demand, stock status and stock value moved over the recorded weeks."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.classify import stock_status
from stockflow.operators.metrics import with_reorder_point, with_safety_stock
from stockflow.policy import DEFAULT_POLICY, Policy

SEASON_WEEKS = 52
PROFILE_SCHEMA = ("sku_id string, weekly_trend double, season_amplitude double, explained_share double, "
                  "next_peak_week date, peak_usage double")


def _terms(t):
    """A constant, the week and the yearly wave, for each week number."""
    angle = 2 * np.pi * t / SEASON_WEEKS
    return np.stack([np.ones_like(angle), t + 0 * angle, np.sin(angle), np.cos(angle)], -1)


def seasonal_demand_profile(staged: DataFrame, first_week: dt.date, last_week: dt.date) -> DataFrame:
    """Per SKU with a year of recorded usage: its weekly trend, the height of its
    yearly wave, the share of the ups and downs that both explain, and the week
    after ``last_week``, within a year, in which the wave is highest.

    Usage is fitted by a line plus one yearly wave with the least squared error.
    Spark adds up the sums that this needs per SKU, so no SKU's history is gathered
    in one place; only the small systems of equations, one per row, are solved in
    Python. Weeks count from ``first_week``.
    """
    t = F.datediff("week_start_date", F.lit(first_week)) / 7
    angle = t * (2 * np.pi / SEASON_WEEKS)
    terms = [F.lit(1.0), t, F.sin(angle), F.cos(angle)]
    squares = [F.sum(terms[i] * terms[j]).alias(f"x{i}{j}") for i in range(4) for j in range(i, 4)]
    y = F.col("qty_used")
    sums = (staged.where(y.isNotNull()).groupBy("sku_id")
            .agg(F.count(F.lit(1)).alias("n"), F.min(y).alias("least"), F.max(y).alias("most"),
                 *squares, *(F.sum(term * y).alias(f"y{i}") for i, term in enumerate(terms)), F.sum(y * y).alias("yy"))
            .where(F.col("n") >= SEASON_WEEKS))
    last = (last_week - first_week).days // 7

    def solve(batches):
        for rows in batches:
            left = np.stack([np.stack([rows[f"x{min(i, j)}{max(i, j)}"] for j in range(4)], -1) for i in range(4)], -2)
            right = np.stack([rows[f"y{i}"] for i in range(4)], -1)
            fit = np.linalg.solve(left, right[..., None])[..., 0]
            steady = (rows["least"] == rows["most"]).to_numpy()
            fit[steady] = np.stack([rows["least"], 0 * rows["n"], 0 * rows["n"], 0 * rows["n"]], -1)[steady]
            ahead = _terms(last + np.arange(1.0, SEASON_WEEKS + 1))
            peak = (fit[:, 2:] @ ahead[:, 2:].T).argmax(1)
            spread = np.where(steady, 1, rows["yy"] - rows["y0"] ** 2 / rows["n"])
            weeks = [None if s else last_week + dt.timedelta(weeks=int(k) + 1) for s, k in zip(steady, peak)]
            yield pd.DataFrame({
                "sku_id": rows["sku_id"], "weekly_trend": fit[:, 1], "season_amplitude": np.hypot(fit[:, 2], fit[:, 3]),
                "explained_share": pd.Series(1 - (rows["yy"] - (fit * right).sum(1)) / spread, dtype=object).where(~steady, None),
                "next_peak_week": weeks, "peak_usage": np.maximum((fit * ahead[peak]).sum(1), 0)})
    return sums.mapInPandas(solve, PROFILE_SCHEMA)


def stock_status_history(staged: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Periods of a SKU's successive recorded weeks with the same stock status, as
    each week's own run would have given it: the reorder point of a week rests on
    that week and the ones before it only."""
    so_far = Window.partitionBy("sku_id").orderBy("week_start_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_order = Window.partitionBy("sku_id").orderBy("week_start_date")
    known = staged.select(
        "sku_id", "week_start_date", F.col("ending_stock").alias("current_stock"), F.avg("qty_used").over(so_far).alias("avg_weekly_demand"),
        F.stddev_samp("qty_used").over(so_far).alias("demand_std"), F.avg("lead_time_days").over(so_far).alias("lead_time_avg_days"))
    status = stock_status(with_reorder_point(with_safety_stock(known, p)), p).select("sku_id", "week_start_date", "stock_status")
    changed = F.coalesce(F.col("stock_status") != F.lag("stock_status").over(in_order), F.lit(True))
    periods = (status.withColumn("_changed", changed.cast("int")).withColumn("_period", F.sum("_changed").over(so_far))
               .groupBy("sku_id", "_period")
               .agg(F.min("week_start_date").alias("from_week"), F.max("week_start_date").alias("to_week"),
                    F.first("stock_status").alias("stock_status"), F.count(F.lit(1)).alias("weeks")))
    last = staged.agg(F.max("week_start_date")).scalar()
    return periods.select("sku_id", "from_week", "to_week", "stock_status", "weeks", (F.col("to_week") == last).alias("is_current"))


def stock_value_bridge(staged: DataFrame) -> DataFrame:
    """Per category and week, how the value of stock came from the week before:
    receipts, usage, changed unit costs, and what these leave unexplained.

    A SKU's row a week earlier is its previous one if that is 7 days old, so a
    window finds it; the category's opening value is what all its rows were worth then."""
    before = Window.partitionBy("sku_id").orderBy("week_start_date")
    a_week_ago = F.lag("week_start_date").over(before) == F.date_sub("week_start_date", 7)
    earlier = lambda c: F.when(F.col("_follows"), F.lag(c).over(before))
    rows = (staged.select("sku_id", "category", "week_start_date", "ending_stock", "unit_cost", "qty_received", "qty_used", a_week_ago.alias("_follows"))
            .withColumns({"_stock": earlier("ending_stock"), "_cost": earlier("unit_cost")}))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    cost = F.col("unit_cost")
    weekly = rows.groupBy("category", "week_start_date").agg(
        total(F.col("ending_stock") * cost).alias("closing"), total(F.col("qty_received") * cost).alias("received"),
        total(F.col("qty_used") * cost).alias("used"), total(F.col("_stock") * (cost - F.col("_cost"))).alias("cost_change"))
    # One row per category and week: few, so ordering a category's weeks is cheap.
    weeks = Window.partitionBy("category").orderBy("week_start_date")
    opening = F.when(F.lag("week_start_date").over(weeks) == F.date_sub("week_start_date", 7), F.lag("closing").over(weeks))
    bridge = weekly.withColumn("opening", F.coalesce(opening, F.lit(0.0)))
    rest = F.col("closing") - F.col("opening") - F.col("received") + F.col("used") - F.col("cost_change")
    value = lambda c, name: (F.round(c, 1) + F.lit(0.0)).alias(name)
    return bridge.select("category", "week_start_date", value("opening", "opening_value"), value("received", "received_value"),
                         value("used", "used_value"), value("cost_change", "cost_change_value"), value(rest, "other_change"),
                         value("closing", "closing_value"))
