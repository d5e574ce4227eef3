"""Purchase-order jobs, batch expiry and reorder-point checks equal plain loops
written from their definitions."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from conftest import duckdb_over
from test_ledger import loop_backtest

from stockflow.operators import backtest, purchasing
from stockflow.plans import batch

START, END, TODAY = dt.datetime(2025, 1, 6), dt.datetime(2027, 1, 4), dt.date(2027, 1, 3)
BUCKETS = ((0, "Expired"), (30, "0-30 hari"), (60, "31-60 hari"), (90, "61-90 hari"), (math.inf, "90+ hari"))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, test_data_dir):
    return f"{test_data_dir}/{request.param}"


def rows(folder, sql):
    return duckdb_over(folder).execute(sql).fetchall()


def by_key(df, *key):
    out = {tuple(r[k] for k in key): r.asDict() for r in df.collect()}
    assert len(out) == df.count()
    return out


def same(found, want):
    assert found.keys() == want.keys()
    for key, values in want.items():
        for name, value in values.items():
            assert found[key][name] == (pytest.approx(value, rel=1e-9, abs=1e-6) if isinstance(value, float) else value), (key, name)


@pytest.fixture(scope="module")
def receipts(folder):
    """Valid receipts by movement: SKU, time and quantity."""
    return {m: (sku, at, q) for m, sku, at, kind, q in
            rows(folder, "SELECT movement_id, sku_id, moved_at, movement_type, quantity FROM stock_movements")
            if kind and kind.strip().upper() == "RECEIPT" and q is not None and q > 0 and START <= at < END}


@pytest.fixture(scope="module")
def lines(folder, receipts):
    newest, settled = {}, defaultdict(set)
    for row in rows(folder, "SELECT po_line_id, sku_id, supplier_id, ordered_on, ordered_qty, loaded_at FROM purchase_orders"):
        if row[0] not in newest or row[5] > newest[row[0]][5]:
            newest[row[0]] = row
    for movement, line in rows(folder, "SELECT movement_id, po_line_id FROM order_receipts"):
        if movement in receipts and line is not None:
            settled[line].add(movement)
    lead = dict(rows(folder, "SELECT sku_id, planned_lead_days FROM sku_master"))
    out = {}
    for line, (_, sku, supplier, on, qty, _) in newest.items():
        came = [receipts[m] for m in settled[line]]
        left = qty - sum(r[2] for r in came)
        left = 0.0 if left < 0.05 else left
        due = None if lead.get(sku) is None else on + dt.timedelta(days=int(lead[sku]))
        out[line] = {"sku_id": sku, "supplier_id": supplier, "ordered_on": on, "ordered_qty": qty, "received_qty": float(sum(r[2] for r in came)),
                     "open_qty": left, "due_on": due, "last_receipt_on": max((r[1].date() for r in came), default=None),
                     "status": "received" if left == 0 else "overdue" if due is not None and due < TODAY else "open",
                     "days": [(r[1].date() - on).days for r in came], "lead": lead.get(sku)}
    return out


def test_purchase_order_fulfilment(spark, folder, lines):
    want = {(k,): {n: x for n, x in v.items() if n not in ("days", "lead")} for k, v in lines.items()}
    same(by_key(batch.purchase_order_fulfilment(spark, folder), "po_line_id"), want)


def test_supplier_delivery_reliability(spark, folder, lines):
    want = {}
    for supplier in {v["supplier_id"] for v in lines.values()}:
        own = [v for v in lines.values() if v["supplier_id"] == supplier]
        judged = [d > v["lead"] for v in own if v["lead"] is not None for d in v["days"]]
        due = [v for v in own if v["due_on"] is not None and v["due_on"] < TODAY]
        ordered = sum(v["ordered_qty"] for v in due)
        want[supplier,] = {"receipts": sum(len(v["days"]) for v in own), "judged_receipts": len(judged), "late_receipts": sum(judged),
                           "late_share": sum(judged) / len(judged) if judged else None,
                           "fill_rate": sum(v["ordered_qty"] - v["open_qty"] for v in due) / ordered if ordered else None}
    same(by_key(batch.supplier_delivery_reliability(spark, folder), "supplier_id"), want)


def test_stockout_projection(spark, folder, lines):
    last = batch.as_of_date(spark, folder).first().last_date
    usage = {r.sku_id: r.avg_weekly_demand for r in batch.sku_statistics(spark, folder).collect()}
    want = {}
    for sku, stock in ((r.sku_id, r.current_stock) for r in batch.current_stock(spark, folder).collect()):
        if stock is None:
            continue
        arrivals = defaultdict(float)
        for v in lines.values():
            if v["sku_id"] == sku and v["status"] == "open" and v["due_on"] is not None:
                arrivals[max(1, (v["due_on"] - last).days // 7)] += v["open_qty"]
        def out_in(arrivals):
            level = stock
            for k in range(1, 53):
                level += arrivals.get(k, 0) - (usage[sku] or 0)
                if usage[sku] is not None and level < -1e-6:
                    return last + dt.timedelta(days=7 * k)
        want[sku,] = {"current_stock": stock, "incoming_qty": float(sum(q for k, q in arrivals.items() if k <= 52)),
                      "stockout_week": out_in(arrivals), "stockout_week_without_orders": out_in({})}
    same(by_key(batch.stockout_projection(spark, folder), "sku_id"), want)


def test_batch_expiry_risk(spark, folder, receipts):
    life = {c.strip().lower(): d for c, d in rows(folder, "SELECT category, shelf_life_days FROM shelf_life")}
    stock = {r.sku_id: r.ending_stock for r in batch.stock_ledger(spark, folder).where("week_start_date = '2026-12-28'").collect()}
    want = {}
    for sku, category, cost in rows(folder, "SELECT sku_id, category, unit_cost FROM sku_master"):
        if category is None or category.strip().lower() not in life:
            continue
        left = stock[sku]
        for at, movement, q in sorted(((at, m, q) for m, (s, at, q) in receipts.items() if s == sku), reverse=True):
            held, left = min(q, left), max(0.0, left - q)
            if held > 0.05:
                expiry = at.date() + dt.timedelta(days=life[category.strip().lower()])
                days = (expiry - dt.date(2026, 12, 28)).days
                want[movement,] = {"sku_id": sku, "received_on": at.date(), "qty_left": float(held), "expiry_date": expiry, "days_to_expiry": days,
                                   "potential_loss_value": None if cost is None else held * cost,
                                   "expiry_bucket": next(label for edge, label in BUCKETS if days <= edge)}
    same(by_key(batch.batch_expiry_risk(spark, folder), "movement_id"), want)


def test_reorder_point_backtest_gap(spark, folder):
    points = {r.sku_id: r.reorder_point for r in batch.reorder_point(spark, folder).collect()}
    weeks, want = defaultdict(list), {}
    for r in batch.snapshot_staging(spark, folder).select("sku_id", "week_start_date", "ending_stock").collect():
        weeks[r.sku_id].append((r.week_start_date, r.ending_stock))
    for sku, history in weeks.items():
        run = None
        for week, stock in sorted(history):
            if points[sku] is None or stock is None or stock >= points[sku]:
                run = None
                continue
            if run is None:
                run = want[sku, week] = {"ending_stock": stock, "reorder_point": points[sku], "weeks_below": 0, "stockout_weeks": 0,
                                         "first_stockout_week": None, "warning_weeks": None}
                start = week
            run["weeks_below"] += 1
            if stock == 0:
                run["stockout_weeks"] += 1
                if run["first_stockout_week"] is None:
                    run["first_stockout_week"], run["warning_weeks"] = week, (week - start).days // 7
    same(by_key(batch.reorder_point_backtest_gap(spark, folder), "sku_id", "week_start_date"), want)


def test_category_cost_order_quantity(spark, folder):
    costs = {c.strip().lower(): x for c, *x in rows(folder, "SELECT category, ordering_cost, holding_rate FROM category_costs")}
    flat, want = {r.sku_id: r.eoq for r in batch.economic_order_quantity(spark, folder).collect()}, {}
    for r in batch.sku_statistics(spark, folder).collect():
        order, rate = costs.get((r.category or "").strip().lower(), (None, None))
        order, rate = 150000.0 if order is None else order, 0.2 if rate is None else rate
        hold, need = (r.unit_cost or 0) * rate, None if r.avg_weekly_demand is None else r.avg_weekly_demand * 52
        best = math.sqrt(2 * need * order / hold) if hold and need is not None else None
        cost = lambda q: pytest.approx(need / q * order + q / 2 * hold) if q else None
        want[r.sku_id,] = {"ordering_cost": order, "holding_rate": rate, "eoq": best, "yearly_cost": cost(best), "flat_yearly_cost": cost(flat[r.sku_id])}
    same(by_key(batch.category_cost_order_quantity(spark, folder), "sku_id"), want)


def test_purchase_order_run(spark, folder, lines):
    minimum, active = (dict(rows(folder, q)) for q in ("SELECT sku_id, min_order_qty FROM sku_master", "SELECT supplier_id, is_active FROM supplier_master"))
    want = {}
    for r in batch.sku_summary(spark, folder).collect():
        incoming = float(sum(v["open_qty"] for v in lines.values() if v["sku_id"] == r.sku_id and v["status"] == "open"))
        if r.current_stock is None or r.reorder_point is None or r.current_stock + incoming >= r.reorder_point:
            continue
        qty = max((float(q) for q in (r.eoq, minimum.get(r.sku_id)) if q is not None), default=None)
        want[r.sku_id,] = {"supplier_id": r.supplier_id, "supplier_status": {True: "active", False: "inactive", None: "unknown"}[active.get(r.supplier_id)],
                           "stock_position": r.current_stock + incoming, "incoming_qty": incoming, "reorder_point": r.reorder_point,
                           "order_qty": qty, "order_value": None if None in (qty, r.unit_cost) else qty * r.unit_cost}
    for _ in range(2):  # a second run replaces the first one's orders
        same(by_key(batch.purchase_order_run(spark, folder), "sku_id"), want)
    ordered = {(r.sku_id, r.supplier_id) for r in spark.table("supplier_orders").collect()}
    apart = [r.sku_id for r in spark.table("lines_without_supplier").collect()]
    assert ordered == {(k[0], v["supplier_id"]) for k, v in want.items() if v["supplier_status"] == "active"}
    assert spark.table("supplier_orders").count() == len(ordered)
    assert sorted(apart) == sorted(k[0] for k, v in want.items() if v["supplier_status"] != "active")


def test_purchase_run_minimum_order_and_suppliers(spark):
    """Made-up SKUs: one at its reorder point, one saved by an open order, one with an overdue order only."""
    skus = spark.createDataFrame([("at", 1, 10.0, 10.0, 5.0, 2.0), ("saved", 1, 5.0, 10.0, 5.0, 2.0), ("late", 2, 5.0, 10.0, 5.0, 2.0),
                                  ("plain", 3, 5.0, 10.0, None, None), ("blank", None, None, 10.0, 5.0, 2.0)],
                                 "sku_id string, supplier_id long, current_stock double, reorder_point double, eoq double, unit_cost double")
    orders = spark.createDataFrame([("saved", "open", 5.0), ("late", "overdue", 90.0)], "sku_id string, status string, open_qty double")
    master = spark.createDataFrame([("late", 8), ("plain", None)], "sku_id string, min_order_qty long")
    suppliers = spark.createDataFrame([(1, True), (2, False)], "supplier_id long, is_active boolean")
    got = {r.sku_id: tuple(r)[1:] for r in purchasing.purchase_run(skus, orders, master, suppliers).collect()}
    assert got == {"late": (2, "inactive", 5.0, 0.0, 10.0, 8.0, 16.0), "plain": (3, "unknown", 5.0, 0.0, 10.0, None, None)}


def stockout_runs(history):
    run = None
    for week, stock in sorted(history, key=lambda h: h[0]):
        if stock != 0:
            run = None
        elif run is None:
            run = [week, 1]
            yield run
        else:
            run[1] += 1


def expected_causes(weeks, lines):
    want = {}
    for sku, history in weeks.items():
        for week, n in list(stockout_runs(history)):
            sunday = week + dt.timedelta(days=6)
            later = sorted((v["ordered_on"] + dt.timedelta(days=min(v["days"])), line) for line, v in lines.items()
                           if v["sku_id"] == sku and v["days"] and v["ordered_on"] + dt.timedelta(days=min(v["days"])) > sunday)
            at, line = later[0] if later else (None, None)
            due, on = (lines[line]["due_on"], lines[line]["ordered_on"]) if later else (None, None)
            cause = ("no_delivery" if line is None else "late_delivery" if due is not None and due <= sunday
                     else "ordered_late" if on <= sunday else "not_ordered")
            want[sku, week] = {"weeks_out": n, "cause": cause, "po_line_id": line, "ordered_on": on, "due_on": due, "arrived_on": at}
    return want


def test_stockout_causes(spark, folder, lines):
    weeks = defaultdict(list)
    for r in batch.snapshot_staging(spark, folder).select("sku_id", "week_start_date", "ending_stock").collect():
        weeks[r.sku_id].append((r.week_start_date, r.ending_stock))
    want = expected_causes(weeks, lines)
    assert want
    same(by_key(batch.stockout_causes(spark, folder), "sku_id", "week_start_date"), want)


def test_stockout_causes_at_the_edges(spark):
    """Made-up deliveries: on the stockout's Sunday (too early to end it), two on one day, due on that Sunday, and never due."""
    monday = dt.date(2025, 3, 3)
    day = lambda n: monday + dt.timedelta(days=n)
    history = [("a", day(0), 0.0), ("a", day(14), 0.0), ("a", day(21), None), ("a", day(28), 0.0), ("b", day(0), 0.0), ("c", day(0), 0.0), ("d", day(0), 3.0)]
    made = [(1, "a", day(-9), day(0), day(6)), (3, "a", day(-9), day(6), day(7)), (2, "a", day(-9), day(7), day(7)),
            (4, "a", day(35), None, day(40)), (5, "b", day(-9), day(6), day(9)), (6, "c", day(-9), None, None)]
    found = purchasing.stockout_causes(
        spark.createDataFrame(history, "sku_id string, week_start_date date, ending_stock double"),
        spark.createDataFrame(made, "po_line_id long, sku_id string, ordered_on date, due_on date, first_receipt_on date"))
    assert {tuple(r)[:5] for r in found.collect()} == {
        ("a", day(0), 2, "ordered_late", 2), ("a", day(28), 1, "not_ordered", 4), ("b", day(0), 1, "late_delivery", 5), ("c", day(0), 1, "no_delivery", None)}


def test_replenishment_tuning(spark, folder):
    master = {r[0]: r[1:] for r in rows(folder, "SELECT sku_id, planned_weekly_demand, planned_lead_days, min_order_qty FROM sku_master")}
    t = batch.InventoryTables(spark, folder)
    weeks, want = defaultdict(list), {}
    for r in backtest.backtest_input(batch.staging.latest_versions(t.snapshots), t.sku_master).orderBy("sku_id", "week_start_date").collect():
        weeks[r.sku_id].append((r.demand, r.lead_days))
    for sku, history in weeks.items():
        base, planned, minimum = master[sku]
        asked, tried = sum(d for d, _ in history), {}
        for f in (0.5, 0.75, 1.0, 1.25, 1.5, 1.75, 2.0, 2.25, 2.5, 2.75, 3.0):
            replay = loop_backtest(history, base, planned, minimum, f)
            tried[f] = (sum(w[4] for w in replay) / len(replay), sum(w[3] for w in replay) / asked if asked else None)
        enough = [(round(stock, 9), f) for f, (stock, fill) in tried.items() if fill is not None and fill >= 0.95]
        best = min(enough)[1] if enough else None
        want[sku,] = {"cover_factor": best, "fill_rate": tried[best][1] if enough else None, "avg_ending_stock": tried[best][0] if enough else None,
                      "trigger_level": base * min(max(round(planned / 7), 1), 6) * best if enough else None,
                      "default_fill_rate": tried[1.5][1], "default_avg_ending_stock": tried[1.5][0]}
    assert any(v["cover_factor"] is not None for v in want.values())
    same(by_key(batch.replenishment_tuning(spark, folder), "sku_id"), want)
