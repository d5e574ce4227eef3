"""The SKU metrics and the reports built on them equal values computed here by
plain loops over the newest version of each SKU-week."""

import datetime as dt
import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from conftest import duckdb_over

from stockflow.plans import batch


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, test_data_dir):
    return f"{test_data_dir}/{request.param}"


@pytest.fixture(scope="module")
def skus(folder):
    """Per SKU, every metric by its definition."""
    con = duckdb_over(folder)
    newest = {}
    for row in con.execute("SELECT sku_id, week_start_date, loaded_at, qty_used, ending_stock, unit_cost, lead_time_days "
                           "FROM stock_snapshots WHERE sku_id IS NOT NULL AND week_start_date IS NOT NULL").fetchall():
        if row[:2] not in newest or row[2] > newest[row[:2]][2]:
            newest[row[:2]] = row
    last = max(week for _, week in newest)
    history = defaultdict(list)
    for row in sorted(newest.values(), key=lambda r: r[:2]):
        history[row[0]].append(row)
    out = {}
    for sku, rows in history.items():
        used = [r[3] for r in rows if r[3] is not None]
        costs, leads = [r[5] for r in rows if r[5] is not None], [r[6] for r in rows if r[6] is not None]
        stocks = [r[4] for r in rows if r[4] is not None]
        mean, cost = (statistics.fmean(used) if used else None), (costs[-1] if costs else None)
        lead = statistics.fmean(leads) / 7 if leads else None
        spread = statistics.stdev(used) if len(used) > 1 else 0.0
        safety = 1.65 * spread * math.sqrt(lead) if lead is not None else None
        now = next((r[4] for r in rows if r[1] == last), None)
        average = statistics.fmean(stocks) if stocks else None
        out[sku] = {
            "last": last, "now": now, "cost": cost, "mean": mean, "safety": safety,
            "point": mean * lead + safety if mean is not None and lead is not None else None,
            "eoq": math.sqrt(2 * mean * 52 * 150000 / (cost * 0.2)) if mean is not None and cost else None,
            "turnover": sum(used) / average if used and average else None,
            "days": now / (mean / 7) if now is not None and mean else None,
            "last_use": max((r[1] for r in rows if r[3] is not None and r[3] > 0), default=None),
        }
    quarter = np.percentile([s["mean"] for s in out.values() if s["mean"] is not None], 25)
    for s in out.values():
        known = s["now"] is not None and s["point"] is not None
        s["status"] = ("Understock" if known and s["now"] < s["point"] else
                       "Overstock" if known and s["now"] > 2.5 * s["point"] else "Optimal")
        s["slow"] = bool(known and s["mean"] <= quarter and s["now"] > 2 * s["point"])
        s["dead"] = bool(s["now"] is not None and s["now"] > 0
                         and (s["last_use"] is None or s["last_use"] <= last - dt.timedelta(days=91)))
    return out


@pytest.mark.parametrize("job, column, key", [
    ("safety_stock", "safety_stock", "safety"), ("reorder_point", "reorder_point", "point"),
    ("economic_order_quantity", "eoq", "eoq"), ("turnover_ratio", "turnover_ratio", "turnover"),
    ("days_of_stock", "days_of_stock_remaining", "days"), ("stock_status", "stock_status", "status"),
    ("slow_movers", "is_slow_mover", "slow"), ("sku_summary", "reorder_point", "point")])
def test_metric_per_sku(spark, folder, skus, job, column, key):
    got = {r.sku_id: r[column] for r in getattr(batch, job)(spark, folder).collect()}
    assert got.keys() == skus.keys()
    for sku, value in got.items():
        want = skus[sku][key]
        assert value == (pytest.approx(want, rel=1e-9, abs=1e-9) if isinstance(want, float) else want), sku


def test_dead_stock(spark, folder, skus):
    got = {r.sku_id: (r.current_stock, r.last_usage_week) for r in batch.dead_stock(spark, folder).collect()}
    assert got == {k: (s["now"], s["last_use"]) for k, s in skus.items() if s["dead"]}


def test_status_reports(spark, folder, skus):
    def band(days):
        return "unknown" if days is None else next((b for edge, b in ((7, "<7"), (14, "7-14"), (30, "14-30"), (60, "30-60")) if days < edge), "60+")
    health = {(r.stock_status, r.dos_band): r.sku_count for r in batch.stock_health(spark, folder).collect()}
    assert health == Counter((s["status"], band(s["days"])) for s in skus.values())
    assert {r.stock_status: r.sku_count for r in batch.stock_status_summary(spark, folder).collect()} == Counter(s["status"] for s in skus.values())
    kpis = batch.executive_kpis(spark, folder).first()
    assert kpis.urgent_skus == sum(s["days"] is not None and s["days"] < 7 for s in skus.values())
    assert kpis.inventory_value == pytest.approx(sum(s["now"] * s["cost"] for s in skus.values() if s["now"] is not None and s["cost"] is not None))
    plan = [r.sku_id for r in batch.replenishment_plan(spark, folder).collect()]
    assert sorted(plan) == sorted(k for k, s in skus.items() if s["status"] == "Understock")
    idle = batch.idle_capital(spark, folder).collect()
    assert sum(r.sku_count for r in idle if r.idle_type == "dead") == sum(s["dead"] for s in skus.values())
    assert sum(r.sku_count for r in idle if r.idle_type == "slow") == sum(s["slow"] and not s["dead"] for s in skus.values())
    assert sum(r.understock_skus for r in batch.category_summary(spark, folder).collect()) == len(plan)


def test_forecast_weeks_follow_the_analysis_date(spark, folder, skus):
    last = next(iter(skus.values()))["last"]
    assert all(r.week_start_date > last for r in batch.demand_forecast(spark, folder).collect())
