"""Approximate aggregates stay within their error bounds; forecasts and their
scores agree with direct computations."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockflow.operators import approx, forecast, staging
from stockflow.plans import batch


@pytest.fixture(scope="module")
def folder(test_data_dir):
    return f"{test_data_dir}/sf0.01"


def test_approx_distinct_counts_within_five_percent(spark, folder):
    raw = batch._t(spark, folder).snapshots
    exact = {r.week_start_date: r.n for r in raw.groupBy("week_start_date").agg(F.count_distinct("sku_id").alias("n")).collect()}
    for r in approx.approx_active_skus_per_week(raw).collect():
        assert abs(r.active_skus - exact[r.week_start_date]) <= 0.05 * exact[r.week_start_date]
    exact_s = {r.supplier_id: r.n for r in raw.groupBy("supplier_id").agg(F.count_distinct("sku_id").alias("n")).collect()}
    for r in approx.approx_distinct_skus_per_supplier(raw).collect():
        assert abs(r.sku_count - exact_s[r.supplier_id]) <= 0.05 * exact_s[r.supplier_id]


def rank_ok(values, q, got):
    s = np.sort(np.asarray(values))
    n = len(s)
    lo, hi = np.searchsorted(s, got, "left"), np.searchsorted(s, got, "right")
    return lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_approx_quantiles_within_rank_error(spark, folder):
    staged = batch._staged(batch._t(spark, folder))
    pdf = staged.select("category", "qty_used").where("qty_used is not null").toPandas()
    for r in approx.approx_demand_quantiles_by_category(staged).collect():
        vals = pdf[pdf.category == r.category].qty_used
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(vals, q, v), (r.category, q, v)
    thresholds = batch.approx_slow_mover_threshold(spark, folder).collect()
    means = [r.avg_weekly_demand for r in batch.sku_statistics(spark, folder).collect() if r.avg_weekly_demand is not None]
    for r in thresholds:
        assert rank_ok(means, r.q, r.value)


def test_holt_recovers_a_straight_line():
    weeks = pd.date_range("2025-01-06", periods=20, freq="7D").date
    pdf = pd.DataFrame({"sku_id": "x", "week_start_date": weeks, "qty_used": 10.0 + 2.0 * np.arange(20)})
    out = forecast.holt_forecast(pdf, 3)
    assert list(out.horizon) == [1, 2, 3]
    assert out.forecast_qty.to_numpy() == pytest.approx([50.0, 52.0, 54.0], abs=1e-6)


def test_forecast_scores_against_held_out_weeks(spark):
    rows = []
    for i in range(30):
        w = dt.date(2025, 1, 6) + dt.timedelta(days=7 * i)
        rows.append((w, "flat", 10.0, dt.datetime(2025, 1, 1)))
        rows.append((w, "line", 5.0 + i, dt.datetime(2025, 1, 1)))
    feed = spark.createDataFrame(rows, "week_start_date date, sku_id string, qty_used double, loaded_at timestamp_ntz")
    cutoff = dt.date(2025, 1, 6) + dt.timedelta(days=7 * 21)
    got = {r.sku_id: r for r in forecast.forecast_accuracy_mape(staging.latest_versions(feed), F.lit(cutoff), 8).collect()}
    assert got["flat"].scored_weeks == 8 and got["flat"].mape == pytest.approx(0.0, abs=1e-9)
    assert got["line"].mape == pytest.approx(0.0, abs=1e-6)


def test_moving_average_error_matches_direct_computation(spark, folder):
    staged = batch._deduped(batch._t(spark, folder)).select("sku_id", "week_start_date", "qty_used").toPandas()
    got = {r.sku_id: r for r in batch.moving_average_forecast_error(spark, folder).collect()}
    sku = sorted(got)[0]
    s = staged[staged.sku_id == sku].set_index("week_start_date").qty_used
    apes = []
    for w, y in s.items():
        past = [v for d, v in s.items() if 7 <= (w - d).days <= 28 and v == v and v is not None]
        if past and y == y and y is not None and y > 0:
            apes.append(abs(y - np.mean(past)) / y)
    assert got[sku].scored_weeks == len(apes)
    if apes:
        assert got[sku].mape == pytest.approx(np.mean(apes))


def test_constant_series_with_unknown_first_week_stays_constant():
    weeks = pd.date_range("2025-01-06", periods=6, freq="7D").date
    pdf = pd.DataFrame({"sku_id": "x", "week_start_date": weeks, "qty_used": [np.nan] + [100.0] * 5})
    assert forecast.holt_forecast(pdf, 2).forecast_qty.to_numpy() == pytest.approx([100.0, 100.0])
