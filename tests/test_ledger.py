"""The stock ledger and the rule backtest equal plain loops."""

import datetime as dt
import random

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stockflow.operators import backtest, ledger
from stockflow.policy import DEFAULT_RULE, Period

PERIOD = Period(dt.date(2025, 1, 6), dt.date(2025, 3, 31))


def weeks(period):
    d, out = period.start, []
    while d <= period.end:
        out.append(d)
        d += dt.timedelta(days=7)
    return out


def loop_ledger(opening, flows, calendar):
    rows, stock = [], opening
    for w in calendar:
        demand, received = flows.get(w, (0.0, 0.0))
        used = min(demand, stock + received)
        ending = stock + received - used
        rows.append((w, stock, received, demand, used, ending, demand - used))
        stock = ending
    return rows


def test_stock_ledger_equals_loop(spark):
    rng = random.Random(7)
    calendar = weeks(PERIOD)
    master, weekly, flows = [], [], {}
    for s in range(12):
        sku = f"S{s:02d}"
        opening = round(rng.uniform(0, 50), 1)
        master.append((sku, opening))
        for w in calendar:
            if rng.random() < 0.7:
                f = (round(rng.uniform(0, 40), 1), float(round(rng.choice([0, 0, rng.uniform(0, 60)]), 1)))
                flows[(sku, w)] = f
                weekly.append((sku, w, f[0], f[1]))
    master_df = spark.createDataFrame(master, "sku_id string, opening_stock double")
    weekly_df = spark.createDataFrame(weekly, "sku_id string, week_start_date date, demand double, received double")
    got = {(r.sku_id, r.week_start_date): r for r in ledger.stock_ledger(weekly_df, master_df, PERIOD).collect()}
    assert len(got) == 12 * len(calendar)
    for sku, opening in master:
        per_sku = {w: flows[(sku, w)] for w in calendar if (sku, w) in flows}
        for w, beginning, received, demand, used, ending, lost in loop_ledger(opening, per_sku, calendar):
            r = got[(sku, w)]
            assert r.beginning_stock == pytest.approx(beginning, abs=1e-6)
            assert r.qty_used == pytest.approx(used, abs=1e-6)
            assert r.ending_stock == pytest.approx(ending, abs=1e-6)
            assert r.lost_demand == pytest.approx(lost, abs=1e-6)
            assert r.ending_stock >= 0
            if ending == 0:
                assert r.ending_stock == 0.0


def loop_backtest(history, base, planned, moq, factor, rule=DEFAULT_RULE):
    lead_weeks = min(max(round(planned / 7.0), 1), rule.max_trigger_lead_weeks)
    trigger = base * lead_weeks * factor
    stock = rule.opening_factor * trigger
    arrivals = [0.0] * len(history)
    out = []
    for t, (demand, lead) in enumerate(history):
        received = arrivals[t]
        used = min(demand, stock + received)
        ending = stock + received - used
        order = 0.0
        if ending < trigger:
            order = max(moq, rule.order_up_to_factor * trigger - ending)
            due = t + min(max(round(lead / 7.0), 1), rule.max_arrival_weeks)
            if due < len(history):
                arrivals[due] += order
        out.append((stock, received, demand, used, ending, order))
        stock = ending
    return out


@pytest.mark.parametrize("batch_rows", [7, 10000])
def test_backtest_equals_loop(spark, batch_rows):
    rng = random.Random(11)
    rows, truth = [], {}
    for s in range(9):
        sku = f"B{s}"
        base, planned, moq = rng.uniform(5, 30), rng.choice([3.0, 10.5, 17.5, 60.0]), float(rng.choice([10, 50]))
        n = rng.randint(1, 25)
        start = dt.date(2025, 1, 6) + dt.timedelta(days=7 * rng.randint(0, 5))
        hist = [(round(rng.uniform(0, 40), 1), rng.choice([2.0, 10.5, 17.5, 24.5, 80.0])) for _ in range(n)]
        for t, (d, lead) in enumerate(hist):
            rows.append((sku, start + dt.timedelta(days=7 * t), d, lead, base, planned, moq))
        for f in (1.0, 1.5):
            for t, vals in enumerate(loop_backtest(hist, base, planned, moq, f)):
                truth[(f, sku, start + dt.timedelta(days=7 * t))] = vals
    history = spark.createDataFrame(pd.DataFrame(rows, columns=[
        "sku_id", "week_start_date", "demand", "lead_days", "planned_weekly_demand", "planned_lead_days",
        "min_order_qty"]))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    try:
        got = backtest.policy_backtest(history, (1.0, 1.5)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(truth)
    for r in got:
        want = truth[(r.cover_factor, r.sku_id, r.week_start_date)]
        have = (r.beginning_stock, r.qty_received, r.demand, r.qty_used, r.ending_stock, r.order_qty)
        assert have == pytest.approx(want, abs=1e-9)


flows = st.lists(st.tuples(st.integers(0, 12), st.sampled_from([0.0, 0.1, 2.5, 7.0, 30.0]),
                           st.sampled_from([0.0, 0.1, 5.0, 40.0])), max_size=25)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(flows, st.sampled_from([0.0, 3.3, 20.0]))
def test_ledger_invariants(spark, events, opening):
    calendar = weeks(PERIOD)
    weekly = {}
    for w, d, r in events:
        prev = weekly.get(calendar[w], (0.0, 0.0))
        weekly[calendar[w]] = (prev[0] + d, prev[1] + r)
    rows = [("s", w, d, r) for w, (d, r) in weekly.items()]
    weekly_df = spark.createDataFrame(rows, "sku_id string, week_start_date date, demand double, received double")
    master = spark.createDataFrame([("s", opening)], "sku_id string, opening_stock double")
    got = sorted(ledger.stock_ledger(weekly_df, master, PERIOD).collect(), key=lambda r: r.week_start_date)
    assert len(got) == len(calendar)
    previous_end = opening
    for r in got:
        assert r.beginning_stock == pytest.approx(previous_end, abs=1e-9)
        assert r.beginning_stock + r.qty_received - r.qty_used == pytest.approx(r.ending_stock, abs=1e-9)
        assert r.ending_stock >= 0 and r.qty_used <= r.demand + 1e-9
        assert r.lost_demand == pytest.approx(r.demand - r.qty_used, abs=1e-9)
        if r.lost_demand > 1e-9:
            assert r.ending_stock == 0.0
        previous_end = r.ending_stock
