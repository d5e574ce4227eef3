"""Batch jobs over the inventory tables, one function per report.

Each function reads ``{data_dir}/{table}.parquet`` and returns a lazy
DataFrame (a few materialise a small intermediate first; see
``stockflow.session.materialize``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import (approx, backtest, classify, dashboard, forecast, history, ledger, metrics,
                                 purchasing, quality, replenishment, reports, staging)
from stockflow.plans import outputs as weekly_outputs
from stockflow.policy import DEFAULT_PERIOD, DEFAULT_POLICY, DEFAULT_RULE
from stockflow.streaming import sink
from stockflow.session import materialize, materialize_observed, new_run_dir, shared_dir, write_observed
from stockflow.sources.tables import InventoryTables, read_snapshot_csv

SWEEP_FACTORS = (1.0, 1.25, 1.5, 2.0)
TUNING_FACTORS = tuple(k / 4 for k in range(2, 13))


def _t(spark: SparkSession, data_dir: str) -> InventoryTables:
    return InventoryTables(spark, data_dir)


def _staged(t: InventoryTables, with_master: bool = True) -> DataFrame:
    return staging.stage_snapshots(t.snapshots, t.sku_master if with_master else None)


def _deduped(t: InventoryTables) -> DataFrame:
    return staging.latest_versions(t.snapshots)


def _as_of(t: InventoryTables):
    return staging.last_date(t.snapshots)


def _dimension(t: InventoryTables, *columns: str) -> DataFrame:
    """Columns of the SKU dimension; the master is joined to the per-SKU rows, for the category."""
    return metrics.sku_dimension(_staged(t, False), columns, DEFAULT_POLICY, t.sku_master)


# Staging and data quality

def snapshot_staging(spark, data_dir):
    """The typed, deduplicated weekly fact: newest load per SKU-week, master
    category, parsed expiry, stock value and stockout flag."""
    return _staged(_t(spark, data_dir))


def snapshot_csv_ingest(spark, data_dir, csv_dir: str):
    """The typed, deduplicated weekly fact from a feed of headered CSV files in
    ``csv_dir``; only the SKU master comes from ``data_dir``."""
    return staging.stage_snapshots(read_snapshot_csv(spark, csv_dir), _t(spark, data_dir).sku_master)


def snapshot_quarantine(spark, data_dir, out_dir: str | None = None):
    """Write the loaded versions that break a rule, with their reasons, to
    their own folder (apart from the clean staged fact) and return them."""
    t = _t(spark, data_dir)
    path = out_dir or new_run_dir(spark, "snapshot-quarantine")
    rejected = quality.snapshot_quarantine(t.snapshots, t.sku_master, t.supplier_master)
    return write_observed(rejected, path)[0]


def snapshot_upsert(spark, data_dir, table_dir: str | None = None, single_loads: int = 7):
    """Merge the feed's loads, day by day, into the current snapshot table at ``table_dir``
    (created when absent; a fresh folder under the shared folder by default) and return the table.

    The newest loaded_at wins per SKU-week, so reapplying a load changes nothing and
    several loads may be merged at once: the last ``single_loads`` load days are merged
    one by one, as they would arrive, and the backlog before them in one go."""
    path = table_dir or new_run_dir(spark, "snapshot-table")
    for load in staging.daily_loads(_t(spark, data_dir).snapshots, single_loads):
        sink.upsert(staging.latest_versions(load), path, staging.KEY, "week_start_date", [F.col("loaded_at").desc()])
    return spark.read.parquet(path).select(staging.RAW_COLUMNS)


def snapshot_as_known_at(spark, data_dir, known_at: dt.datetime = dt.datetime(2026, 1, 1)):
    """The fact as it was known at a load time: later loads and corrections are ignored (time travel over loads)."""
    return staging.snapshot_as_known_at(_t(spark, data_dir).snapshots, known_at)


def latest_sku_attributes(spark, data_dir):
    """Each SKU's current attributes: every attribute's value in the latest week where it is set."""
    return staging.latest_sku_attributes(_deduped(_t(spark, data_dir)))


def sku_attribute_changes(spark, data_dir):
    """Audit trail of supplier and unit-cost changes between a SKU's consecutive weeks."""
    return quality.sku_attribute_changes(_deduped(_t(spark, data_dir)))


def ledger_balance_check(spark, data_dir):
    """Staged weeks that do not balance (opening + received - used != closing) or lack usage."""
    return quality.ledger_balance_check(_deduped(_t(spark, data_dir)))


def snapshot_continuity_check(spark, data_dir):
    """Weeks whose opening stock breaks from the SKU's previous recorded closing stock."""
    return quality.snapshot_continuity_check(_deduped(_t(spark, data_dir)))


def snapshot_gap_report(spark, data_dir):
    """Runs of missing Mondays inside each SKU's reporting life."""
    return quality.snapshot_gap_report(_t(spark, data_dir).snapshots)


def reference_integrity_check(spark, data_dir):
    """Supplier and SKU keys used by the feeds that the master tables do not know, with row counts."""
    t = _t(spark, data_dir)
    return quality.reference_integrity_check(t.snapshots, t.movements, t.sku_master, t.supplier_master)


def load_latency_report(spark, data_dir):
    """Per week: rows loaded, rows loaded late, the largest delay and the number of corrections."""
    return quality.load_latency_report(_t(spark, data_dir).snapshots)


# Core per-SKU metrics

def as_of_date(spark, data_dir):
    """The analysis date: the latest week in the feed, used as today by every current-state metric."""
    return staging.as_of_date(_t(spark, data_dir).snapshots)


def sku_statistics(spark, data_dir):
    """Per-SKU history statistics: attributes, usage and lead-time mean and
    spread, totals, stockout weeks, average stock."""
    t = _t(spark, data_dir)
    return (staging.resolve_category(metrics.sku_statistics(_staged(t, False)), t.sku_master)
            .select(metrics.STATISTIC_COLUMNS))


def current_stock(spark, data_dir):
    """Stock on hand per SKU at the analysis date (NULL for a SKU missing that week)."""
    t = _t(spark, data_dir)
    return metrics.current_stock(_deduped(t), _as_of(t))


def _statistics(t: InventoryTables) -> DataFrame:
    return metrics.sku_statistics_with_current(_staged(t, False), _as_of(t))


def safety_stock(spark, data_dir):
    """Safety stock per SKU from usage variability over the mean lead time at the policy's service level."""
    sku = metrics.with_safety_stock(_statistics(_t(spark, data_dir)))
    return sku.select("sku_id", "lead_time_weeks", "safety_stock")


def reorder_point(spark, data_dir):
    """Reorder point per SKU: expected usage over the mean lead time plus safety stock."""
    sku = metrics.with_reorder_point(metrics.with_safety_stock(_statistics(_t(spark, data_dir))))
    return sku.select("sku_id", "reorder_point")


def economic_order_quantity(spark, data_dir):
    """Economic order quantity per SKU from annualised usage, ordering cost and holding cost."""
    return metrics.with_eoq(_statistics(_t(spark, data_dir))).select("sku_id", "eoq")


def turnover_ratio(spark, data_dir):
    """Stock turnover per SKU over the whole history (total usage / average stock)."""
    return metrics.with_turnover(_statistics(_t(spark, data_dir))).select("sku_id", "turnover_ratio")


def days_of_stock(spark, data_dir):
    """Days of stock left per SKU at the analysis date at the mean usage rate."""
    return metrics.with_days_of_stock(_statistics(_t(spark, data_dir))).select("sku_id", "days_of_stock_remaining")


def _usage_values(t: InventoryTables):
    """Each SKU's usage value, written once, with their number and sum."""
    usage = F.coalesce(F.col("total_value_used"), F.lit(0.0)).alias("usage_value")
    return materialize_observed(metrics.sku_statistics(_staged(t, False)).select("sku_id", usage), "usage-values",
                                n=F.count(F.lit(1)), total=F.sum("usage_value"))


def _abc(t: InventoryTables, rank: str | None = None):
    values, info = _usage_values(t)
    abc = classify.abc_classes(values, DEFAULT_POLICY, "usage_value", F.lit(info["total"]).cast("double"), rank)
    return abc.select("sku_id", "usage_value", "cum_pct_value", "abc_class", *([rank] if rank else [])), info["n"]


def abc_classification(spark, data_dir):
    """ABC class per SKU by cumulative share of usage value (Pareto)."""
    return _abc(_t(spark, data_dir))[0]


def slow_movers(spark, data_dir):
    """SKUs in the lowest usage quarter holding more than twice their reorder point."""
    return _dimension(_t(spark, data_dir), "sku_id", "is_slow_mover")


def stock_status(spark, data_dir):
    """Understock / Optimal / Overstock per SKU against its reorder point."""
    return _dimension(_t(spark, data_dir), "sku_id", "stock_status")


def sku_summary(spark, data_dir):
    """The SKU dimension: attributes, statistics, replenishment metrics, ABC class, slow-mover flag and status."""
    return _dimension(_t(spark, data_dir), *metrics.SUMMARY_COLUMNS)


def supplier_performance(spark, data_dir):
    """Lead-time performance per supplier: SKUs supplied, mean, spread and worst lead time, fastest first."""
    return reports.supplier_performance(_deduped(_t(spark, data_dir)))


def expiry_risk(spark, data_dir):
    """Stock at the analysis date carrying an expiry date, with days left, value at risk and an age bucket."""
    t = _t(spark, data_dir)
    return reports.expiry_risk(_staged(t), _as_of(t))


def weekly_trend(spark, data_dir):
    """National weekly totals: usage, receipts, stock value, stockout SKUs and active SKUs."""
    return reports.weekly_trend(_staged(_t(spark, data_dir), False))


def abc_summary(spark, data_dir):
    """SKU count and usage value per ABC class, with their shares."""
    return reports.abc_summary(_abc(_t(spark, data_dir))[0])


def _abc_xyz(t: InventoryTables) -> DataFrame:
    return classify.xyz_classes(_dimension(t, "sku_id", "abc_class", "avg_weekly_demand", "demand_std", "total_value_used"))


def abc_xyz_classification(spark, data_dir):
    """Per SKU: ABC class by usage value and XYZ class by demand variability."""
    return _abc_xyz(_t(spark, data_dir)).select("sku_id", "abc_class", "xyz_class", "demand_cv", "avg_weekly_demand", "demand_std")


def abc_xyz_matrix(spark, data_dir):
    """SKU count and usage value per ABC x XYZ cell."""
    return classify.abc_xyz_matrix(_abc_xyz(_t(spark, data_dir)))


def stock_status_summary(spark, data_dir):
    """Number of SKUs in each stock status."""
    return reports.stock_status_summary(stock_status(spark, data_dir))


# Dashboard pages

def executive_kpis(spark, data_dir):
    """Headline figures: active SKUs, inventory value, share understocked and urgent SKUs."""
    return dashboard.executive_kpis(_dimension(_t(spark, data_dir), "_at_last", "current_stock", "unit_cost", "stock_status",
                                               "days_of_stock_remaining"))


def stock_health(spark, data_dir):
    """SKU counts by stock status and days-of-stock band."""
    return dashboard.stock_health(_dimension(_t(spark, data_dir), "stock_status", "days_of_stock_remaining"))


def pareto_curve(spark, data_dir):
    """SKUs in usage-value order with rank, cumulative value and SKU shares and class."""
    return dashboard.pareto_curve(*_abc(_t(spark, data_dir), "value_rank"))


def pareto_top_k(spark, data_dir, k: int = DEFAULT_POLICY.top_k):
    """The k SKUs with the highest usage value, shares measured against all SKUs."""
    values, info = _usage_values(_t(spark, data_dir))
    return dashboard.pareto_top_k(values, F.lit(info["total"]).cast("double"), k)


def replenishment_plan(spark, data_dir):
    """Purchase suggestions for understocked SKUs: EOQ as order size, coverage and urgency."""
    return dashboard.replenishment_plan(_dimension(
        _t(spark, data_dir), "sku_id", "sku_name", "supplier_id", "current_stock", "reorder_point", "eoq",
        "days_of_stock_remaining", "stock_status"))


def dead_stock(spark, data_dir):
    """SKUs holding stock with no usage in the last weeks, with the capital tied up."""
    return dashboard.dead_stock(_dimension(_t(spark, data_dir), "sku_id", "category", "current_stock", "unit_cost",
                                           "last_usage_week", "_recent_usage"))


def idle_capital(spark, data_dir):
    """Capital in dead and slow-moving stock by category (a SKU counts once)."""
    return dashboard.idle_capital(_dimension(_t(spark, data_dir), "category", "current_stock", "unit_cost", "is_slow_mover", "_recent_usage"))


def expiry_aging(spark, data_dir):
    """Expiry exposure by bucket and category: SKUs, quantity and potential loss."""
    t = _t(spark, data_dir)
    return dashboard.expiry_aging(reports.expiry_risk(_staged(t), _as_of(t)))


def supplier_ranking(spark, data_dir):
    """Suppliers ranked by speed (mean lead time) and consistency (lead-time spread)."""
    t = _t(spark, data_dir)
    return dashboard.supplier_ranking(reports.supplier_performance(_deduped(t)), t.supplier_master)


def supplier_scorecard(spark, data_dir):
    """Supplier performance with master data and the value of usage sourced from each supplier."""
    t = _t(spark, data_dir)
    return dashboard.supplier_scorecard(reports.supplier_performance(_deduped(t), with_usage_value=True), t.supplier_master)


def demand_moving_average(spark, data_dir):
    """Weekly usage per SKU with a trailing moving average over calendar weeks."""
    return dashboard.demand_moving_average(_deduped(_t(spark, data_dir)), DEFAULT_POLICY.moving_average_weeks)


def category_month_heatmap(spark, data_dir):
    """Total usage by category and calendar month, for the seasonality heatmap."""
    return dashboard.category_month_heatmap(_staged(_t(spark, data_dir)))


def usage_by_supplier_country(spark, data_dir):
    """Usage and usage value by supplier country and category (a star-schema slice)."""
    t = _t(spark, data_dir)
    return dashboard.usage_by_supplier_country(_staged(t), t.supplier_master)


def warehouse_weekly_stock_value(spark, data_dir):
    """Stock value, SKUs and stockouts per warehouse per week."""
    return dashboard.warehouse_weekly_stock_value(_staged(_t(spark, data_dir), False))


def stockout_trend_by_category(spark, data_dir):
    """Weekly stockout rate per category."""
    return dashboard.stockout_trend_by_category(_staged(_t(spark, data_dir)))


def category_summary(spark, data_dir):
    """Per category: SKUs, inventory value, usage value, understocked SKUs and stockout weeks."""
    return dashboard.category_summary(_dimension(_t(spark, data_dir), "category", "current_stock", "unit_cost", "total_value_used",
                                                 "stock_status", "weeks_stockout_count"))


def stock_age_profile(spark, data_dir):
    """Capital on hand by weeks since each SKU's last receipt."""
    return dashboard.stock_age_profile(_dimension(_t(spark, data_dir), "current_stock", "unit_cost", "_last_receipt_age"))


def stock_as_of_week(spark, data_dir, as_of: dt.date = dt.date(2026, 1, 5)):
    """Point-in-time stock: each SKU's latest recorded stock at or before a date."""
    return dashboard.stock_as_of_week(_deduped(_t(spark, data_dir)), as_of)


# Goods movements and the stock ledger

def _validated(t: InventoryTables) -> DataFrame:
    return ledger.validate_movements(t.movements, DEFAULT_PERIOD)


def movement_staging(spark, data_dir, out_dir: str | None = None):
    """Stage the movement log: one job writes the clean movements and the
    rejected ones (with their reason) to separate folders under ``out_dir``;
    returns the clean movements."""
    path = out_dir or new_run_dir(spark, "movement-staging")
    clean, _ = ledger.write_staged_movements(_validated(_t(spark, data_dir)), path)
    return clean


def movement_quarantine(spark, data_dir):
    """Rejected goods movements with the first rule each breaks and its copy count."""
    return ledger.movement_quarantine(_validated(_t(spark, data_dir)))


def _weekly(t: InventoryTables) -> DataFrame:
    return ledger.weekly_totals_from_log(t.movements, DEFAULT_PERIOD)


def movement_weekly_totals(spark, data_dir):
    """Weekly demand (issues), receipts and movement count per SKU from clean movements, each once."""
    return _weekly(_t(spark, data_dir))


def _ledger(t: InventoryTables) -> DataFrame:
    return ledger.stock_ledger(_weekly(t), t.sku_master, DEFAULT_PERIOD)


def stock_ledger(spark, data_dir):
    """Dense SKU x week stock ledger from movements and opening stock; usage capped by what is available."""
    return _ledger(_t(spark, data_dir))


def ledger_snapshot_reconciliation(spark, data_dir):
    """SKU-weeks where the snapshot feed and the movement ledger disagree on ending stock."""
    t = _t(spark, data_dir)
    return ledger.ledger_snapshot_reconciliation(_deduped(t), _ledger(t))


def ledger_stock_status(spark, data_dir):
    """Stock status per SKU from the movement ledger and planned lead times."""
    t = _t(spark, data_dir)
    return ledger.ledger_stock_status(_ledger(t), t.sku_master, DEFAULT_POLICY, DEFAULT_PERIOD)


# Replenishment rule, shelf life and backtests

def replenishment_orders(spark, data_dir):
    """Orders the reorder rule places when a week ends below the trigger level."""
    t = _t(spark, data_dir)
    return replenishment.replenishment_orders(_deduped(t), t.sku_master, DEFAULT_RULE)


def receipt_schedule(spark, data_dir):
    """Arrival week of the rule's orders, quantities arriving together summed."""
    t = _t(spark, data_dir)
    return replenishment.receipt_schedule(
        replenishment.replenishment_orders(_deduped(t), t.sku_master, DEFAULT_RULE), DEFAULT_RULE)


def assign_expiry(spark, data_dir):
    """Expiry dates derived from category shelf life for perishable stock on hand."""
    t = _t(spark, data_dir)
    return (replenishment.assign_expiry(_staged(t), t.shelf_life)
            .select("sku_id", "week_start_date", "category", "shelf_life_days", "assigned_expiry_date"))


def expiry_risk_from_shelf_life(spark, data_dir):
    """Expiry risk at the analysis date from shelf-life expiry dates."""
    t = _t(spark, data_dir)
    return replenishment.expiry_risk_from_shelf_life(replenishment.assign_expiry(_staged(t), t.shelf_life),
                                                     _as_of(t))


def _replay(t: InventoryTables, factors) -> DataFrame:
    return backtest.policy_backtest(backtest.backtest_input(_deduped(t), t.sku_master), factors, DEFAULT_RULE)


def policy_backtest(spark, data_dir):
    """Replay of the reorder rule over each SKU's recorded usage and lead times."""
    return _replay(_t(spark, data_dir), (DEFAULT_RULE.cover_factor,)).select(*backtest.BACKTEST_COLUMNS)


def reorder_policy_sweep(spark, data_dir):
    """The backtest for several trigger cover factors, summarised into service and stock."""
    return backtest.reorder_policy_sweep(_replay(_t(spark, data_dir), SWEEP_FACTORS))


def backtest_service_level(spark, data_dir):
    """Per-SKU service of the default rule in the backtest: stockout weeks, fill rate, orders."""
    return backtest.backtest_service_level(_replay(_t(spark, data_dir), (DEFAULT_RULE.cover_factor,)))


def replenishment_tuning(spark, data_dir):
    """Per SKU, the reorder trigger that would have met 95% of demand with the least stock, beside the default rule."""
    t = _t(spark, data_dir)
    history = backtest.backtest_input(_deduped(t), t.sku_master)
    return backtest.replenishment_tuning(backtest.service_by_factor(history, TUNING_FACTORS), t.sku_master)


def reorder_point_backtest_gap(spark, data_dir):
    """Runs of weeks below the reorder point, the stockouts in them and how early the point warned."""
    return metrics.reorder_point_backtest_gap(_deduped(_t(spark, data_dir)))


# Purchase orders

def _order_lines(t: InventoryTables) -> DataFrame:
    return purchasing.settled_lines(t.purchase_orders, t.order_receipts, t.movements, t.sku_master, DEFAULT_PERIOD)


def purchase_order_fulfilment(spark, data_dir, today: dt.date = DEFAULT_PERIOD.last_day):
    """Per order line: ordered, received and open quantity, and whether it is received, open or overdue."""
    return purchasing.purchase_order_fulfilment(_order_lines(_t(spark, data_dir)), today)


def supplier_delivery_reliability(spark, data_dir, today: dt.date = DEFAULT_PERIOD.last_day):
    """Per supplier: the share of receipts later than planned, and the share of the due quantity delivered."""
    return purchasing.supplier_delivery_reliability(_order_lines(_t(spark, data_dir)), today)


def stockout_projection(spark, data_dir, today: dt.date = DEFAULT_PERIOD.last_day):
    """The week each SKU runs out at its mean usage, with and without its open orders."""
    t = _t(spark, data_dir)
    return purchasing.stockout_projection(_statistics(t), purchasing.purchase_order_fulfilment(_order_lines(t), today), _as_of(t))


def purchase_order_run(spark, data_dir, today: dt.date = DEFAULT_PERIOD.last_day, location: str | None = None,
                       database: str | None = None):
    """The weekly purchase run: what to order from each supplier, given stock on hand and on order. Publishes
    the orders as tables in place of the last run's (by default in the warehouse folder) and returns all lines."""
    t = _t(spark, data_dir)
    skus = _dimension(t, "sku_id", "supplier_id", "current_stock", "reorder_point", "eoq", "unit_cost")
    fulfilment = purchasing.purchase_order_fulfilment(_order_lines(t), today)
    lines = materialize(purchasing.purchase_run(skus, fulfilment, t.sku_master, t.supplier_master))
    where = location or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/purchase-runs"
    weekly_outputs.publish_orders(lines, where, database)
    return lines


def stockout_causes(spark, data_dir):
    """Why each stockout happened: its next delivery came late, was ordered late or only after stock had run out."""
    t = _t(spark, data_dir)
    return purchasing.stockout_causes(_deduped(t), _order_lines(t))


def batch_expiry_risk(spark, data_dir):
    """Deliveries of perishable stock still on hand, with their expiry date and value."""
    t = _t(spark, data_dir)
    perishable = purchasing.perishable_skus(t.sku_master, t.shelf_life)
    return purchasing.batch_expiry_risk(t.movements, ledger.stock_ledger(_weekly(t), perishable, DEFAULT_PERIOD), perishable)


def category_cost_order_quantity(spark, data_dir):
    """Economic order quantity at each category's own costs, beside the yearly cost of the flat-cost quantity."""
    t = _t(spark, data_dir)
    return metrics.category_cost_order_quantity(sku_statistics(spark, data_dir), t.category_costs)


# Approximate aggregates

def approx_slow_mover_threshold(spark, data_dir):
    """Approximate quartiles of mean weekly usage across SKUs (the slow-mover threshold at scale)."""
    stats = metrics.sku_statistics(_staged(_t(spark, data_dir), False))
    return approx.approx_quantiles(stats, "avg_weekly_demand", (0.25, 0.5, 0.75))


def approx_active_skus_per_week(spark, data_dir):
    """Approximate distinct SKUs with a row each week."""
    return approx.approx_active_skus_per_week(_t(spark, data_dir).snapshots)


def approx_demand_quantiles_by_category(spark, data_dir):
    """Approximate median, 90th and 99th percentile of weekly usage per category."""
    return approx.approx_demand_quantiles_by_category(_staged(_t(spark, data_dir)))


def approx_distinct_skus_per_supplier(spark, data_dir):
    """Approximate distinct SKUs each supplier has delivered."""
    return approx.approx_distinct_skus_per_supplier(_t(spark, data_dir).snapshots)


# Forecasting

def moving_average_forecast_error(spark, data_dir):
    """Per-SKU MAPE of the trailing moving average used as next week's forecast."""
    return forecast.moving_average_forecast_error(_deduped(_t(spark, data_dir)), DEFAULT_POLICY.moving_average_weeks)


def demand_forecast(spark, data_dir, horizon: int = 4):
    """Weekly usage forecast per SKU with Holt's linear trend, for the weeks after its history."""
    return forecast.demand_forecast(_deduped(_t(spark, data_dir)), horizon)


def forecast_accuracy_mape(spark, data_dir, holdout_weeks: int = 8):
    """Held-out accuracy of the Holt forecast: train before a cutoff, score the weeks after it."""
    t = _t(spark, data_dir)
    cutoff = F.date_sub(_as_of(t), 7 * holdout_weeks)
    return forecast.forecast_accuracy_mape(_deduped(t), cutoff, holdout_weeks)


# Development over time

def seasonal_demand_profile(spark, data_dir):
    """Trend and yearly season of each SKU's usage, with its next seasonal peak."""
    t = _t(spark, data_dir)
    first, last = t.snapshots.agg(F.min("week_start_date"), F.max("week_start_date")).first()
    return history.seasonal_demand_profile(_deduped(t), first or dt.date.min, last or dt.date.min)


def stock_status_history(spark, data_dir):
    """Periods in which each SKU was understocked, well stocked or overstocked, as seen at the time."""
    return history.stock_status_history(_deduped(_t(spark, data_dir)))


def stock_value_bridge(spark, data_dir):
    """Why each category's stock value changed from week to week."""
    return history.stock_value_bridge(_staged(_t(spark, data_dir)))


# The weekly batch and its sinks

def inventory_analytics_run(spark, data_dir, out_dir: str | None = None):
    """The weekly batch: stage the feed and write the five analytic outputs; reports rows written."""
    t = _t(spark, data_dir)
    out = out_dir or new_run_dir(spark, "inventory-analytics")
    return weekly_outputs.run_inventory_analytics(spark, t.snapshots, t.sku_master, out)


def _outputs_from_written_fact(spark, t: InventoryTables, work: str):
    staged, info = weekly_outputs.stage_to_parquet_observed(t.snapshots, t.sku_master, f"{work}/fact")
    return weekly_outputs.build_outputs(staged, DEFAULT_POLICY, as_of=info["last_date"])


def bi_csv_export(spark, data_dir, out_dir: str | None = None):
    """The five outputs as headered CSV folders for the BI tool; reports headers and rows read back."""
    t = _t(spark, data_dir)
    work = new_run_dir(spark, "bi-export")
    return weekly_outputs.export_csv(spark, _outputs_from_written_fact(spark, t, work), out_dir or f"{work}/csv")


def result_tables_materialize(spark, data_dir, database: str | None = None, location: str | None = None):
    """The five outputs as named catalog tables in the warehouse folder, replaced on every run of any session."""
    t = _t(spark, data_dir)
    work = new_run_dir(spark, "result-tables-work")
    where = location or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/result-tables"
    return weekly_outputs.materialize_tables(spark, _outputs_from_written_fact(spark, t, work), where, database)
