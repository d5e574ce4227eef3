"""Streaming jobs stopped and restarted over load files give the batch answer
and never count a load twice. Rows are made up for the test."""

import datetime as dt
import os

from stockflow.operators.staging import latest_versions
from stockflow.sources.tables import MOVEMENT_SCHEMA, SNAPSHOT_SCHEMA
from stockflow.streaming import movements, snapshots


def land(spark, rows, schema, folder, name):
    tmp = f"{folder}/_tmp_{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.replace(f"{tmp}/{part}", f"{folder}/{name}.parquet")


def snap(week, sku, ending, loaded, used=1.0):
    return (week, sku, "n", "c", "W", 1, ending + used, 0.0, used, ending, 2.0, 7.0, 10, None, loaded)


W1, W2 = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
LOAD1 = [snap(W1, "a", 0.0, dt.datetime(2024, 1, 8)), snap(W1, "a", 0.0, dt.datetime(2024, 1, 8)),
         snap(W1, "b", 4.0, dt.datetime(2024, 1, 8))]
LOAD2 = [snap(W1, "a", 3.0, dt.datetime(2024, 1, 20)), snap(W2, "b", 0.0, dt.datetime(2024, 1, 15)),
         snap(W2, "a", 2.0, dt.datetime(2024, 1, 15))]


def test_snapshot_streams_survive_restart(spark, tmp_path):
    src = str(tmp_path / "landing")
    os.makedirs(src)
    w = str(tmp_path)
    land(spark, LOAD1, SNAPSHOT_SCHEMA, src, "load1")

    def run_all():
        snapshots.ingest_snapshots(spark, src, f"{w}/current", f"{w}/cp1")
        snapshots.track_current_stock(spark, src, f"{w}/stock", f"{w}/cp2")
        snapshots.track_stockout_alerts(spark, src, f"{w}/alerts", f"{w}/cp3")
        snapshots.track_weekly_trend(spark, src, f"{w}/snap", f"{w}/trend", f"{w}/cp4")

    run_all()
    land(spark, LOAD2, SNAPSHOT_SCHEMA, src, "load2")
    run_all()
    run_all()
    everything = spark.createDataFrame(LOAD1 + LOAD2, SNAPSHOT_SCHEMA)
    want = sorted(latest_versions(everything).collect())
    got = sorted(snapshots.current_snapshots(spark, f"{w}/current").collect())
    assert [tuple(r) for r in got] == [tuple(r) for r in want]
    stock = sorted(tuple(r) for r in snapshots.current_stock_table(spark, f"{w}/stock").collect())
    assert stock == [("a", W2, 2.0), ("b", W2, 0.0)]
    alerts = sorted(tuple(r) for r in snapshots.stockout_alerts(spark, f"{w}/alerts").collect())
    assert alerts == [("a", W1, dt.datetime(2024, 1, 8), True), ("b", W2, dt.datetime(2024, 1, 15), False)]
    trend = [(r.week_start_date, r.stockout_sku_count, r.active_sku_count)
             for r in snapshots.weekly_trend_table(spark, f"{w}/trend").collect()]
    assert trend == [(W1, 0, 2), (W2, 1, 2)]


def move(mid, sku, kind, qty, moved, loaded):
    return (mid, sku, "W1", moved, kind, qty, None, loaded)


def test_movement_streams_count_each_movement_once(spark, tmp_path):
    src = str(tmp_path / "landing")
    os.makedirs(src)
    w = str(tmp_path)
    t = dt.datetime(2025, 1, 7, 10)
    first = [move(1, "a", "ISSUE", 5.0, t, t), move(1, "a", "ISSUE", 5.0, t, t),
             move(2, "a", " receipt ", 8.0, t, t), move(3, "a", "TRANSFER", 1.0, t, t)]
    second = [move(1, "a", "ISSUE", 5.0, t, t), move(4, "a", "ISSUE", 2.0, t + dt.timedelta(days=7), t),
              move(5, "a", "ISSUE", -1.0, t, t)]
    land(spark, first, MOVEMENT_SCHEMA, src, "m1")

    def run_all():
        movements.track_weekly_movements(spark, src, f"{w}/weekly", f"{w}/quarantine", f"{w}/cp1")
        movements.track_book_stock(spark, src, f"{w}/book", f"{w}/cp2")

    run_all()
    land(spark, second, MOVEMENT_SCHEMA, src, "m2")
    run_all()
    weekly = sorted(tuple(r) for r in movements.weekly_movements_table(spark, f"{w}/weekly").collect())
    assert weekly == [("a", dt.date(2025, 1, 6), 5.0, 8.0, 2), ("a", dt.date(2025, 1, 13), 2.0, 0.0, 1)]
    book = [tuple(r) for r in movements.book_stock_table(spark, f"{w}/book").collect()]
    assert book == [("a", "W1", 1.0, t + dt.timedelta(days=7))]
    late = [move(6, "a", "RECEIPT", 4.0, t, t - dt.timedelta(days=90))]
    land(spark, late, MOVEMENT_SCHEMA, src, "m3")
    run_all()
    weekly = sorted(tuple(r) for r in movements.weekly_movements_table(spark, f"{w}/weekly").collect())
    assert weekly[0] == ("a", dt.date(2025, 1, 6), 5.0, 12.0, 3)
    assert [r.book_stock for r in movements.book_stock_table(spark, f"{w}/book").collect()] == [5.0]
    rejected = sorted((r.movement_id, r.reason) for r in spark.read.parquet(f"{w}/quarantine").collect())
    assert rejected == [(3, "unknown_type"), (5, "non_positive_quantity")]
