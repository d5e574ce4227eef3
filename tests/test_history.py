"""Season, status periods and the value bridge against plain loops over the newest
version of each SKU-week."""

import datetime as dt
import math
import statistics
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
from conftest import duckdb_over

from stockflow.operators import history
from stockflow.plans import batch

WEEK = dt.timedelta(weeks=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, test_data_dir):
    return f"{test_data_dir}/{request.param}"


@pytest.fixture(scope="module")
def skus(folder):
    """Per SKU its weeks in order: (week, used, received, stock, cost, lead time, category)."""
    rows = duckdb_over(folder).execute(
        "SELECT DISTINCT ON (s.sku_id, week_start_date) s.sku_id, week_start_date, qty_used, qty_received, ending_stock, s.unit_cost, lead_time_days, "
        "coalesce(m.category, trim(s.category)) FROM stock_snapshots s LEFT JOIN sku_master m USING (sku_id) ORDER BY s.sku_id, week_start_date, loaded_at DESC").fetchall()
    return {sku: [r[1:] for r in own] for sku, own in groupby(rows, lambda r: r[0])}


def test_seasonal_demand_profile(spark, folder, skus):
    found = {r.sku_id: r for r in batch.seasonal_demand_profile(spark, folder).collect()}
    weeks = [r[0] for own in skus.values() for r in own]
    first, last = min(weeks), max(weeks)
    assert found.keys() == {k for k, own in skus.items() if sum(r[1] is not None for r in own) >= 52} and found

    def terms(week):
        t = (week - first).days / 7
        return [1, t, math.sin(2 * math.pi * t / 52), math.cos(2 * math.pi * t / 52)]
    for sku, r in found.items():
        x, y = np.array([terms(w[0]) for w in skus[sku] if w[1] is not None]), np.array([w[1] for w in skus[sku] if w[1] is not None])
        if y.min() == y.max():
            assert (r.weekly_trend, r.season_amplitude, r.explained_share, r.next_peak_week, r.peak_usage) == (0, 0, None, None, y[0])
            continue
        fit = np.linalg.lstsq(x, y, rcond=None)[0]
        wave = {last + k * WEEK: np.dot(fit[2:], terms(last + k * WEEK)[2:]) for k in range(1, 53)}
        share = 1 - ((y - x @ fit) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert (r.weekly_trend, r.season_amplitude, r.explained_share) == pytest.approx((fit[1], np.hypot(*fit[2:]), share), rel=1e-6, abs=1e-7)
        assert wave[r.next_peak_week] == pytest.approx(max(wave.values()))
        assert r.peak_usage == pytest.approx(max(0, np.dot(fit, terms(r.next_peak_week))), rel=1e-6, abs=1e-6)


def test_a_made_up_season_is_found_again(spark):
    first = dt.date(2024, 1, 1)
    rows = [("A", first + k * WEEK, 50 + 0.25 * k + 20 * math.sin(2 * math.pi * k / 52)) for k in range(104) if k % 7]
    rows += [("B", first + k * WEEK, 3.0) for k in range(60)] + [("C", first, None), (None, first, 1.0)]
    frame = spark.createDataFrame(rows, "sku_id string, week_start_date date, qty_used double")
    found = {r.sku_id: tuple(r)[1:] for r in history.seasonal_demand_profile(frame, first, first + 103 * WEEK).collect()}
    assert found["A"][:3] == pytest.approx((0.25, 20, 1)) and found["A"][3] == first + 117 * WEEK
    assert found["B"] == (0, 0, None, None, 3) and len(found) == 2


def test_stock_status_history(spark, folder, skus):
    last, expected = max(r[0] for own in skus.values() for r in own), set()
    for sku, own in skus.items():
        statuses = []
        for n, (week, _, _, stock, *_) in enumerate(own, 1):
            used, lead = ([r[i] for r in own[:n] if r[i] is not None] for i in (1, 5))
            point = None
            if used and lead:
                weeks = statistics.fmean(lead) / 7
                point = statistics.fmean(used) * weeks + 1.65 * (statistics.stdev(used) if len(used) > 1 else 0) * math.sqrt(weeks)
            known = stock is not None and point is not None
            statuses.append((week, "Understock" if known and stock < point else "Overstock" if known and stock > 2.5 * point else "Optimal"))
        for status, run in groupby(statuses, lambda s: s[1]):
            run = [week for week, _ in run]
            expected.add((sku, run[0], run[-1], status, len(run), run[-1] == last))
    found = {tuple(r) for r in batch.stock_status_history(spark, folder).collect()}
    assert found == expected
    now = {r.sku_id: r.stock_status for r in batch.stock_status(spark, folder).collect()}
    assert all(now[sku] == status for sku, _, _, status, _, current in found if current)


def test_stock_value_bridge(spark, folder, skus):
    parts = defaultdict(lambda: defaultdict(float))
    for own in skus.values():
        before = {r[0]: r for r in own}
        for week, used, received, stock, cost, _, category in own:
            here, old = parts[category, week], before.get(week - WEEK)
            for name, amount, price in (("closing", stock, cost), ("received", received, cost), ("used", used, cost),
                                        ("changed", old and old[3], None if not old or cost is None or old[4] is None else cost - old[4])):
                here[name] += 0 if amount is None or price is None else amount * price
    found = {(r.category, r.week_start_date): tuple(r)[2:] for r in batch.stock_value_bridge(spark, folder).collect()}
    assert found.keys() == parts.keys()
    for (category, week), p in parts.items():
        opening = parts[category, week - WEEK]["closing"] if (category, week - WEEK) in found else 0
        rest = p["closing"] - opening - p["received"] + p["used"] - p["changed"]
        assert found[category, week] == pytest.approx((opening, p["received"], p["used"], p["changed"], rest, p["closing"]), abs=0.11)
