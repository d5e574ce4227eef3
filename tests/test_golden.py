"""A 13-row snapshot feed with hand-worked results (made-up SKUs for the test):
ties across the A line, a SKU exactly at its reorder point, a zero-cost
zero-usage SKU with a bad expiry text, and a SKU missing the last week."""

import math

import pytest

from stockflow.operators import metrics, reports, staging
from stockflow.sources.tables import read_snapshot_csv

GOLDEN_CSV = """week_start_date,sku_id,sku_name,category,warehouse_id,supplier_id,beginning_stock,qty_received,qty_used,ending_stock,unit_cost,lead_time_days,min_order_qty,expiry_date
2024-01-01,K1,flour,food,W1,1,60,0,10,50,100,7,10,2024-01-31
2024-01-08,K1,flour,food,W1,1,50,0,20,30,100,7,10,2024-02-07
2024-01-15,K1,flour,food,W1,1,30,0,30,0,100,7,10,2024-02-14
2024-01-01,K2,sugar,food,W1,1,100,0,10,90,50,14,10,2024-01-31
2024-01-08,K2,sugar,food,W1,1,90,0,10,80,50,14,10,2024-02-07
2024-01-15,K2,sugar,food,W1,1,80,0,10,70,50,14,10,2024-02-14
2024-01-01,K3,resin,chemical,W2,2,10,0,5,5,100,7,10,2024-01-15
2024-01-08,K3,resin,chemical,W2,2,5,10,5,10,100,7,10,2024-01-15
2024-01-15,K3,resin,chemical,W2,2,10,0,5,5,100,7,10,2024-01-15
2024-01-01,K4,crate,packaging,W2,2,50,0,0,50,0,7,10,
2024-01-08,K4,crate,packaging,W2,2,50,0,0,50,0,7,10,
2024-01-15,K4,crate,packaging,W2,2,50,0,0,50,0,7,10,n/a
2024-01-01,K5,wire,metal,W1,3,9,0,4,5,250,28,10,
"""

EXPECTED = {
    # sku: mean, deviation, current, safety, reorder, eoq, turnover, days, share, class, slow, status
    "K1": (20, 10, 0, 16.5, 36.5, 3949.6835, 2.25, 0, 0.6, "A", False, "Understock"),
    "K2": (10, 0, 70, 0, 20, 3949.6835, 0.375, 49, 0.75, "A", False, "Overstock"),
    "K3": (5, 0, 5, 0, 5, 1974.8418, 2.25, 7, 0.9, "B", False, "Optimal"),
    "K4": (0, 0, 50, 0, 0, None, 0, None, 1, "C", True, "Overstock"),
    "K5": (4, None, None, 0, 16, 1117.1392, 0.8, None, 1, "C", False, "Optimal"),
}
COLUMNS = ["avg_weekly_demand", "demand_std", "current_stock", "safety_stock", "reorder_point", "eoq",
           "turnover_ratio", "days_of_stock_remaining", "cum_pct_value", "abc_class", "is_slow_mover",
           "stock_status"]


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(b, (int, float)) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-4)
    return a == b


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("golden") / "feed.csv"
    path.write_text(GOLDEN_CSV)
    return staging.stage_snapshots(read_snapshot_csv(spark, str(path)))


def test_sku_summary_matches_hand_worked_values(staged):
    rows = {r.sku_id: r for r in metrics.sku_summary(staged).collect()}
    assert set(rows) == set(EXPECTED)
    for sku, values in EXPECTED.items():
        got = [getattr(rows[sku], c) for c in COLUMNS]
        for column, g, e in zip(COLUMNS, got, values):
            assert same(g, e), f"{sku}.{column}: {g} != {e}"


def test_supplier_performance(staged):
    got = [tuple(r) for r in reports.supplier_performance(staged).collect()]
    expected = [(2, 2, 7.0, 0.0, 7.0), (1, 2, 10.5, 3.8341, 14.0), (3, 1, 28.0, None, 28.0)]
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert all(same(a, b) for a, b in zip(g, e)), (g, e)


def test_expiry_risk(staged):
    as_of = staging.last_date(staged)
    got = sorted((r.sku_id, r.days_to_expiry, r.potential_loss_value, r.expiry_bucket)
                 for r in reports.expiry_risk(staged, as_of).collect())
    assert got == [("K2", 30, 3500.0, "0-30 hari"), ("K3", 0, 500.0, "Expired")]


def test_weekly_trend(staged):
    got = [(r.total_qty_used, r.total_qty_received, r.total_stock_value, r.stockout_sku_count, r.active_sku_count)
           for r in reports.weekly_trend(staged).collect()]
    assert got == [(29.0, 0.0, 11250.0, 0, 5), (35.0, 10.0, 8000.0, 0, 4), (45.0, 0.0, 4000.0, 1, 4)]


def test_bad_expiry_text_is_null(staged):
    k4 = [r.expiry_date for r in staged.where("sku_id = 'K4'").collect()]
    assert k4 == [None, None, None]
