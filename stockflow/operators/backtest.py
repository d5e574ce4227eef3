"""Replay of the replenishment rule over recorded usage (a backtest).

Orders depend on the stock, and arriving orders change later stock, so the
replay is a true recursion with no window form. It runs in pandas, but the
work is partitioned by Spark (``map_key_groups``): every complete SKU of an
Arrow batch is simulated at once, as arrays of shape (SKUs x weeks), looping
only over weeks. Memory is bounded by the batch size plus one SKU's history.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.grouped import group_layout, map_key_groups
from stockflow.operators.replenishment import rule_parameters
from stockflow.operators.staging import dense_weeks
from stockflow.policy import DEFAULT_RULE, ReplenishmentRule

BACKTEST_COLUMNS = ["sku_id", "week_start_date", "beginning_stock", "qty_received", "demand",
                    "qty_used", "ending_stock", "order_qty"]
BACKTEST_SCHEMA = ("cover_factor double, sku_id string, week_start_date date, beginning_stock double, "
                   "qty_received double, demand double, qty_used double, ending_stock double, order_qty double")


def backtest_input(staged_raw: DataFrame, sku_master: DataFrame) -> DataFrame:
    """Dense weekly history per SKU from its first to last staged week:
    demand = recorded usage (0 when NULL or the week is missing) and the
    week's lead time, else the planned one."""
    master = sku_master.select("sku_id", "planned_weekly_demand", "planned_lead_days", "min_order_qty")
    return (dense_weeks(staged_raw, ["qty_used", "lead_time_days"]).join(master, "sku_id")
            .where(F.col("planned_weekly_demand").isNotNull() & F.col("planned_lead_days").isNotNull())
            .select("sku_id", "week_start_date",
                    F.coalesce(F.col("qty_used"), F.lit(0.0)).alias("demand"),
                    F.coalesce(F.col("lead_time_days"), F.col("planned_lead_days")).alias("lead_days"),
                    "planned_weekly_demand", "planned_lead_days", "min_order_qty"))


def simulate(pdf: pd.DataFrame, factors: Sequence[float], rule: ReplenishmentRule) -> pd.DataFrame:
    """Replay complete SKU histories (rows sorted by SKU and week) for each factor."""
    if pdf.empty:
        return pd.DataFrame(columns=["cover_factor"] + BACKTEST_COLUMNS)
    starts, lengths, row, pos = group_layout(pdf["sku_id"])
    k, w = len(starts), int(lengths.max())
    demand = np.zeros((k, w))
    lead = np.ones((k, w))
    demand[row, pos] = pdf["demand"].to_numpy(dtype=float)
    lead[row, pos] = pdf["lead_days"].to_numpy(dtype=float)
    base = pdf["planned_weekly_demand"].to_numpy(dtype=float)[starts]
    planned = pdf["planned_lead_days"].to_numpy(dtype=float)[starts]
    moq = pdf["min_order_qty"].to_numpy(dtype=float)[starts]
    lead_weeks = np.clip(np.round(planned / 7.0), 1, rule.max_trigger_lead_weeks)
    arrive_in = np.clip(np.round(lead / 7.0), 1, rule.max_arrival_weeks).astype(int)
    out = []
    for f in factors:
        trigger = base * lead_weeks * f
        stock = rule.opening_factor * trigger
        arrivals = np.zeros((k, w))
        cols = {name: np.zeros((k, w)) for name in ("beginning", "received", "used", "ending", "order")}
        for t in range(w):
            live = t < lengths
            received = arrivals[:, t]
            available = stock + received
            used = np.minimum(demand[:, t], available)
            ending = available - used
            place = live & (ending < trigger)
            qty = np.where(place, np.maximum(moq, rule.order_up_to_factor * trigger - ending), 0.0)
            due = t + arrive_in[:, t]
            lands = place & (due < lengths)
            arrivals[lands, due[lands]] += qty[lands]
            cols["beginning"][:, t] = stock
            cols["received"][:, t] = received
            cols["used"][:, t] = used
            cols["ending"][:, t] = ending
            cols["order"][:, t] = qty
            stock = np.where(live, ending, stock)
        out.append(pd.DataFrame({
            "cover_factor": float(f),
            "sku_id": pdf["sku_id"].to_numpy(),
            "week_start_date": pdf["week_start_date"].to_numpy(),
            "beginning_stock": cols["beginning"][row, pos],
            "qty_received": cols["received"][row, pos],
            "demand": demand[row, pos],
            "qty_used": cols["used"][row, pos],
            "ending_stock": cols["ending"][row, pos],
            "order_qty": cols["order"][row, pos],
        }))
    return pd.concat(out, ignore_index=True)


def policy_backtest(history: DataFrame, factors: Sequence[float] = (DEFAULT_RULE.cover_factor,),
                    rule: ReplenishmentRule = DEFAULT_RULE) -> DataFrame:
    """Replay the rule over each SKU's dense history (see ``backtest_input``),
    once per cover factor; adds ``cover_factor`` to the output."""
    factors = tuple(factors)
    return map_key_groups(history, "sku_id", "week_start_date",
                          lambda pdf: simulate(pdf, factors, rule), BACKTEST_SCHEMA)


def backtest_service_level(replay: DataFrame) -> DataFrame:
    """Per SKU: weeks replayed, stockout weeks, fill rate, orders and quantity ordered."""
    return replay.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.count_if(F.col("ending_stock") == 0).alias("stockout_weeks"),
        F.try_divide(F.sum("qty_used"), F.nullif(F.sum("demand"), F.lit(0.0))).alias("fill_rate"),
        F.count_if(F.col("order_qty") > 0).alias("orders_placed"),
        F.sum("order_qty").alias("ordered_qty"))


def reorder_policy_sweep(replay: DataFrame) -> DataFrame:
    """Service and stock of the replayed rule per cover factor."""
    return (replay.groupBy("cover_factor").agg(
        F.count_if(F.col("ending_stock") == 0).alias("stockout_weeks"),
        F.sum(F.col("demand") - F.col("qty_used")).alias("lost_demand"),
        F.try_divide(F.sum("qty_used"), F.nullif(F.sum("demand"), F.lit(0.0))).alias("fill_rate"),
        F.count_if(F.col("order_qty") > 0).alias("orders_placed"),
        F.avg("ending_stock").alias("avg_ending_stock"))
        .orderBy("cover_factor"))


def service_by_factor(history: DataFrame, factors: Sequence[float], rule: ReplenishmentRule = DEFAULT_RULE) -> DataFrame:
    """Usage met, demand and mean ending stock per SKU and cover factor. The weeks
    are summed up where they are replayed, one factor at a time."""
    factors = tuple(factors)

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([simulate(pdf, (f,), rule).groupby(["sku_id", "cover_factor"], as_index=False)
                          .agg(qty_used=("qty_used", "sum"), demand=("demand", "sum"), avg_ending_stock=("ending_stock", "mean"))
                          for f in factors])

    return map_key_groups(history, "sku_id", "week_start_date", summarise,
                          "sku_id string, cover_factor double, qty_used double, demand double, avg_ending_stock double")


def replenishment_tuning(service: DataFrame, sku_master: DataFrame, target: float = 0.95,
                         rule: ReplenishmentRule = DEFAULT_RULE) -> DataFrame:
    """Per SKU, the cover factor that meets ``target`` of the demand with the least
    stock (the smaller one of equals), beside the rule's own factor.

    ``service`` is that of ``service_by_factor``. The chosen factor and its figures
    are NULL if none meets the target or nothing was asked for.
    """
    fill = F.try_divide("qty_used", F.nullif(F.col("demand"), F.lit(0.0)))
    enough = F.when(F.col("fill_rate") >= target, F.struct("avg_ending_stock", "cover_factor", "fill_rate"))
    own = F.col("cover_factor") == rule.cover_factor
    return (service.withColumn("fill_rate", fill).groupBy("sku_id")
            .agg(F.min(enough).alias("_best"), F.max(F.when(own, F.col("fill_rate"))).alias("default_fill_rate"),
                 F.max(F.when(own, F.col("avg_ending_stock"))).alias("default_avg_ending_stock"))
            .join(rule_parameters(sku_master, rule, 1.0), "sku_id")
            .select("sku_id", "_best.cover_factor", (F.col("trigger_level") * F.col("_best.cover_factor")).alias("trigger_level"),
                    "_best.fill_rate", "_best.avg_ending_stock", "default_fill_rate", "default_avg_ending_stock"))


__all__ = ["backtest_input", "policy_backtest", "backtest_service_level", "reorder_policy_sweep",
           "replenishment_tuning", "rule_parameters", "service_by_factor", "simulate"]
