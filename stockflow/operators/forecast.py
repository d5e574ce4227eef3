"""Demand forecasting: the moving-average view scored as a forecast, and a
per-SKU exponential-smoothing model (Holt's linear trend) with its
held-out accuracy.

The smoothing recursion runs in pandas over complete SKU groups batched by
Spark (``map_key_groups``), vectorised across the SKUs of a batch and across
the parameter grid; Spark builds the dense weekly series, partitions the work
and joins the forecasts back to the recorded usage.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.grouped import group_layout, map_key_groups
from stockflow.operators.staging import dense_weeks

ALPHAS = (0.1, 0.2, 0.3, 0.5, 0.8)
BETAS = (0.0, 0.05, 0.1, 0.2)
FORECAST_SCHEMA = ("sku_id string, week_start_date date, horizon int, forecast_qty double, "
                   "alpha double, beta double")


def moving_average_forecast_error(staged_raw: DataFrame, weeks: int = 4) -> DataFrame:
    """Per SKU: MAPE of the trailing ``weeks``-week mean (rows dated 7 to
    7 x weeks days earlier) used as next week's forecast, over weeks with usage
    above 0 and a forecast."""
    day = F.unix_date(F.col("week_start_date"))
    past = Window.partitionBy("sku_id").orderBy(day).rangeBetween(-7 * weeks, -7)
    scored = (staged_raw.select("sku_id", "qty_used", F.avg("qty_used").over(past).alias("_forecast"))
              .withColumn("_ape", F.when(F.col("_forecast").isNotNull() & (F.col("qty_used") > 0),
                                         F.abs(F.col("qty_used") - F.col("_forecast")) / F.col("qty_used"))))
    return scored.groupBy("sku_id").agg(F.count("_ape").alias("scored_weeks"), F.avg("_ape").alias("mape"))


def weekly_series(staged_raw: DataFrame, until=None, active_weeks: int = 13) -> DataFrame:
    """Dense weekly usage per SKU from its first week to ``until`` (by default
    the latest week of the feed, so that all forecasts start there); missing or
    NULL weeks stay NULL, so the model skips them. SKUs without a row in the
    last ``active_weeks`` weeks have ended and are left out."""
    end = staged_raw.agg(F.max("week_start_date")).first()[0] if until is None else until
    week = F.col("week_start_date")
    live = (staged_raw.where(week <= F.lit(end)).withColumn("_last", F.max(week).over(Window.partitionBy("sku_id")))
            .where(F.col("_last") > F.date_sub(F.lit(end), 7 * active_weeks)))
    return dense_weeks(live, ["qty_used"], F.lit(end))


def holt_forecast(pdf: pd.DataFrame, horizon: int, alphas: Sequence[float] = ALPHAS,
                  betas: Sequence[float] = BETAS) -> pd.DataFrame:
    """Fit Holt's linear trend per SKU (grid search on one-step-ahead squared
    error) and forecast ``horizon`` weeks after the SKU's last week."""
    if pdf.empty:
        return pd.DataFrame(columns=["sku_id", "week_start_date", "horizon", "forecast_qty", "alpha", "beta"])
    starts, lengths, row, pos = group_layout(pdf["sku_id"])
    k, w = len(starts), int(lengths.max())
    y = np.full((k, w), np.nan)
    y[row, pos] = pdf["qty_used"].to_numpy(dtype=float)
    grid = list(itertools.product(alphas, betas))
    g = len(grid)
    a = np.array([p[0] for p in grid])[None, :]
    b = np.array([p[1] for p in grid])[None, :]
    first = np.nan_to_num(y[np.arange(k), (~np.isnan(y)).argmax(axis=1)])
    slope = np.zeros(k) if w < 2 else np.nan_to_num(y[:, 1] - y[:, 0])
    level = np.repeat(first[:, None], g, axis=1)
    trend = np.repeat(slope[:, None], g, axis=1)
    sse = np.zeros((k, g))
    for t in range(1, w):
        obs = y[:, t][:, None]
        seen = ~np.isnan(obs) & (t < lengths)[:, None]
        pred = level + trend
        err = np.where(seen, obs - pred, 0.0)
        sse += err * err
        new_level = np.where(seen, a * np.nan_to_num(obs) + (1 - a) * pred, pred)
        trend = np.where(seen, b * (new_level - level) + (1 - b) * trend, trend)
        level = new_level
    best = np.argmin(sse, axis=1)
    pick = np.arange(k)
    lvl, trd = level[pick, best], trend[pick, best]
    last_week = pd.to_datetime(pdf["week_start_date"].to_numpy()[starts + lengths - 1])
    frames = []
    for h in range(1, horizon + 1):
        frames.append(pd.DataFrame({
            "sku_id": pdf["sku_id"].to_numpy()[starts],
            "week_start_date": (last_week + pd.Timedelta(days=7 * h)).date,
            "horizon": h,
            "forecast_qty": np.maximum(lvl + h * trd, 0.0),
            "alpha": a[0, best], "beta": b[0, best],
        }))
    return pd.concat(frames, ignore_index=True)


def demand_forecast(staged_raw: DataFrame, horizon: int = 4, until=None) -> DataFrame:
    """Weekly usage forecast per active SKU for the ``horizon`` weeks after the
    latest week of the feed (or after ``until``)."""
    series = weekly_series(staged_raw, until)
    return map_key_groups(series, "sku_id", "week_start_date",
                          lambda pdf: holt_forecast(pdf, horizon), FORECAST_SCHEMA)


def forecast_accuracy_mape(staged_raw: DataFrame, cutoff, horizon: int = 8) -> DataFrame:
    """Train on weeks up to ``cutoff``, forecast the next ``horizon`` weeks and
    score against the usage recorded there: per SKU, scored weeks (usage above
    0) and the mean absolute percentage error."""
    fc = demand_forecast(staged_raw, horizon, until=cutoff)
    actual = staged_raw.where(F.col("week_start_date") > cutoff).select("sku_id", "week_start_date", "qty_used")
    ape = F.when(F.col("qty_used") > 0, F.abs(F.col("qty_used") - F.col("forecast_qty")) / F.col("qty_used"))
    return (fc.join(actual, ["sku_id", "week_start_date"])
            .groupBy("sku_id").agg(F.count(ape).alias("scored_weeks"), F.avg(ape).alias("mape"),
                                   F.first("alpha").alias("alpha"), F.first("beta").alias("beta")))
