"""Boundary cases of the classification, status, expiry and staging rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockflow.functions.columns import expiry_bucket, parse_iso_date
from stockflow.functions.ordered import exact_quantile
from stockflow.operators import classify, metrics, replenishment, staging
from stockflow.policy import DEFAULT_POLICY as P


def sku_frame(spark, rows, schema="sku_id string, total_value_used double"):
    return spark.createDataFrame(rows, schema)


def test_abc_cutoffs_are_inclusive(spark):
    df = sku_frame(spark, [("a", 80.0), ("b", 15.0), ("c", 5.0)])
    got = {r.sku_id: r.abc_class for r in classify.abc_classes(df, P).collect()}
    assert got == {"a": "A", "b": "B", "c": "C"}


def test_lone_sku_is_c_and_zero_total_gives_null_share(spark):
    lone = classify.abc_classes(sku_frame(spark, [("a", 7.0)])).collect()
    assert [(r.abc_class, r.cum_pct_value) for r in lone] == [("C", 1.0)]
    zero = classify.abc_classes(sku_frame(spark, [("a", 0.0), ("b", None)])).collect()
    assert sorted((r.sku_id, r.abc_class, r.cum_pct_value) for r in zero) == [("a", "C", None), ("b", "C", None)]


def test_status_at_exact_multiples(spark):
    df = spark.createDataFrame([("at_2_5", 25.0, 10.0), ("at_rop", 10.0, 10.0), ("under", 9.9, 10.0),
                                ("over", 25.1, 10.0), ("null_stock", None, 10.0)],
                               "sku_id string, current_stock double, reorder_point double")
    got = {r.sku_id: r.stock_status for r in classify.stock_status(df).collect()}
    assert got == {"at_2_5": "Optimal", "at_rop": "Optimal", "under": "Understock", "over": "Overstock",
                   "null_stock": "Optimal"}


def test_slow_mover_needs_more_than_twice_the_reorder_point(spark):
    df = spark.createDataFrame([("exact", 1.0, 20.0, 10.0), ("above", 1.0, 20.1, 10.0),
                                ("busy", 9.0, 100.0, 10.0), ("b2", 9.0, 1.0, 1.0), ("b3", 9.0, 1.0, 1.0)],
                               "sku_id string, avg_weekly_demand double, current_stock double, reorder_point double")
    got = {r.sku_id: r.is_slow_mover for r in classify.slow_mover_flag(df).collect()}
    assert got["exact"] is False and got["above"] is True and got["busy"] is False


def test_percentile_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "v double")
    assert exact_quantile(df, "v", 0.25) == pytest.approx(1.75)


def test_expiry_buckets(spark):
    days = [-1, 0, 1, 30, 31, 60, 61, 90, 91]
    df = spark.createDataFrame([(d,) for d in days], "d int")
    got = [r.b for r in df.select(expiry_bucket("d", P.expiry_edges, P.expiry_labels).alias("b")).collect()]
    assert got == ["Expired", "Expired", "0-30 hari", "0-30 hari", "31-60 hari", "31-60 hari",
                   "61-90 hari", "61-90 hari", "90+ hari"]


def test_expiry_parsing_is_strict(spark):
    texts = ["", "2024-02", "2024-02-30", "n/a", " 2024-03-01 ", "01/03/2024", "2024-3-1", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_iso_date("t").alias("d")).collect()]
    assert got == [None, None, None, None, dt.date(2024, 3, 1), None, None, None]


def raw_feed(spark, rows):
    cols = ("week_start_date date, sku_id string, sku_name string, category string, warehouse_id string, "
            "supplier_id long, beginning_stock double, qty_received double, qty_used double, "
            "ending_stock double, unit_cost double, lead_time_days double, min_order_qty long, "
            "expiry_date string, loaded_at timestamp_ntz")
    return spark.createDataFrame(rows, cols)


def row(week, sku, ending, used=1.0, cost=10.0, loaded=None, expiry=None, lead=7.0):
    loaded = loaded or dt.datetime.combine(week, dt.time(12))
    return (week, sku, "n", "cat", "W", 1, (ending or 0.0) + used, 0.0, used, ending, cost, lead, 10, expiry, loaded)


def test_stockout_flag_and_turnover(spark):
    w1, w2 = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    feed = raw_feed(spark, [row(w1, "zero", 0.0), row(w2, "zero", 0.0),
                            row(w1, "neg", -1.0), row(w2, "neg", None)])
    st = staging.stage_snapshots(feed)
    flags = sorted((r.sku_id, r.is_stockout) for r in st.collect())
    assert flags == [("neg", 0), ("neg", 0), ("zero", 1), ("zero", 1)]
    turnover = {r.sku_id: r.turnover_ratio for r in metrics.with_turnover(metrics.sku_statistics(st)).collect()}
    assert turnover["zero"] is None


def test_newest_load_wins_and_usage_value_uses_row_costs(spark):
    w1, w2 = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    early, late = dt.datetime(2024, 1, 9), dt.datetime(2024, 1, 20)
    feed = raw_feed(spark, [row(w1, "a", 5.0, used=2.0, cost=10.0), row(w2, "a", 5.0, used=3.0, cost=20.0, loaded=early),
                            row(w2, "a", 4.0, used=4.0, cost=20.0, loaded=late),
                            row(w2, "a", 4.0, used=4.0, cost=20.0, loaded=late)])
    st = staging.stage_snapshots(feed)
    assert st.count() == 2
    stats = metrics.with_eoq(metrics.sku_statistics(st)).first()
    assert stats.total_value_used == pytest.approx(2 * 10 + 4 * 20)
    assert stats.unit_cost == 20.0
    assert stats.eoq == pytest.approx(((2 * 3.0 * 52 * 150000) / (20.0 * 0.2)) ** 0.5)


def test_missing_last_week_gives_null_current_stock(spark):
    w1, w2 = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    feed = raw_feed(spark, [row(w1, "late", 5.0), row(w2, "late", 6.0), row(w1, "gone", 9.0)])
    got = {r.sku_id: r.current_stock for r in metrics.current_stock(staging.stage_snapshots(feed)).collect()}
    assert got == {"late": 6.0, "gone": None}


def test_arrival_rounds_half_to_even(spark):
    orders = spark.createDataFrame([("a", dt.date(2024, 1, 1), 5.0, 17.5), ("a", dt.date(2024, 1, 1), 3.0, 24.5),
                                    ("b", dt.date(2024, 1, 1), 1.0, 1.0), ("c", dt.date(2024, 1, 1), 1.0, 100.0)],
                                   "sku_id string, week_start_date date, order_qty double, lead_time_days double")
    got = sorted((r.sku_id, r.arrival_week, r.arriving_qty) for r in replenishment.receipt_schedule(orders).collect())
    assert got == [("a", dt.date(2024, 1, 15), 5.0), ("a", dt.date(2024, 1, 29), 3.0),
                   ("b", dt.date(2024, 1, 8), 1.0), ("c", dt.date(2024, 2, 26), 1.0)]


def test_category_resolution_prefers_master(spark):
    w1 = dt.date(2024, 1, 1)
    feed = raw_feed(spark, [row(w1, "known", 1.0), row(w1, "unknown", 1.0)]).withColumn("category", F.lit(" raw "))
    master = spark.createDataFrame([("known", "Clean")], "sku_id string, category string")
    got = {r.sku_id: r.category for r in staging.stage_snapshots(feed, master).collect()}
    assert got == {"known": "Clean", "unknown": "raw"}


def test_star_slice_filters_and_groups_by_dimension_attributes(spark):
    from stockflow.operators.dashboard import star_slice

    fact = spark.createDataFrame([("a", 1, 2.0, 3.0), ("b", 1, 1.0, 1.0), ("c", 9, 4.0, 1.0)],
                                 "sku_id string, supplier_id long, qty_used double, unit_cost double")
    sku = spark.createDataFrame([("a", "red"), ("b", "blue"), ("c", "red")], "sku_id string, colour string")
    sup = spark.createDataFrame([(1, "ID")], "supplier_id long, country_code string")
    got = {tuple(r) for r in star_slice(fact, ["country_code", "colour"], ["total_value_used", "sku_count"],
                                         sku=sku, supplier=sup, where=F.col("qty_used") > 1).collect()}
    assert got == {("ID", "red", 6.0, 1), (None, "red", 4.0, 1)}
