"""The simple replenishment rule and shelf-life expiry, as set-based operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import clamp, expiry_bucket, round_half_even
from stockflow.policy import DEFAULT_POLICY, DEFAULT_RULE, Policy, ReplenishmentRule


def rule_parameters(sku_master: DataFrame, rule: ReplenishmentRule = DEFAULT_RULE,
                    cover_factor: float | None = None) -> DataFrame:
    """Per SKU with planned demand and lead time: the trigger level
    base x clamp(round-half-even(planned lead days / 7), 1, max) x cover factor."""
    f = rule.cover_factor if cover_factor is None else cover_factor
    lead_weeks = clamp(round_half_even(F.col("planned_lead_days") / F.lit(7.0)), 1, rule.max_trigger_lead_weeks)
    return (sku_master.where(F.col("planned_weekly_demand").isNotNull() & F.col("planned_lead_days").isNotNull())
            .select("sku_id", "min_order_qty", "planned_lead_days",
                    (F.col("planned_weekly_demand") * lead_weeks * F.lit(f)).alias("trigger_level")))


def replenishment_orders(staged_raw: DataFrame, sku_master: DataFrame,
                         rule: ReplenishmentRule = DEFAULT_RULE) -> DataFrame:
    """Weeks whose ending stock is below the trigger level, with the order the
    rule places: max(minimum order, order-up-to factor x trigger - ending)."""
    params = rule_parameters(sku_master, rule)
    order = F.greatest(F.col("min_order_qty").cast("double"),
                       F.lit(rule.order_up_to_factor) * F.col("trigger_level") - F.col("ending_stock"))
    return (staged_raw.select("sku_id", "week_start_date", "ending_stock", "lead_time_days")
            .join(params, "sku_id")
            .where(F.col("ending_stock").isNotNull() & (F.col("ending_stock") < F.col("trigger_level")))
            .select("sku_id", "week_start_date", "ending_stock", "trigger_level",
                    order.alias("order_qty"), "lead_time_days"))


def arrival_weeks(lead_days: Column, rule: ReplenishmentRule = DEFAULT_RULE) -> Column:
    return clamp(round_half_even(lead_days / F.lit(7.0)), 1, rule.max_arrival_weeks).cast("int")


def receipt_schedule(orders: DataFrame, rule: ReplenishmentRule = DEFAULT_RULE) -> DataFrame:
    """Arrival week of each order from its own lead time; quantities arriving
    in the same week summed."""
    arrival = F.date_add(F.col("week_start_date"), arrival_weeks(F.col("lead_time_days"), rule) * 7)
    return (orders.where(F.col("lead_time_days").isNotNull())
            .groupBy("sku_id", arrival.alias("arrival_week"))
            .agg(F.sum("order_qty").alias("arriving_qty"), F.count(F.lit(1)).alias("n_orders")))


def assign_expiry(staged: DataFrame, shelf_life: DataFrame) -> DataFrame:
    """Expiry from the category's shelf life for perishable stock on hand.
    Categories match after trimming and ignoring case."""
    life = shelf_life.select(F.lower(F.trim("category")).alias("_cat_key"), "shelf_life_days")
    matched = staged.withColumn("_cat_key", F.lower(F.trim("category"))).join(life, "_cat_key", "left")
    expiry = F.when(F.col("shelf_life_days").isNotNull() & (F.col("ending_stock") > 0),
                    F.date_add(F.col("week_start_date"), F.col("shelf_life_days")))
    return matched.withColumn("assigned_expiry_date", expiry).drop("_cat_key")


def expiry_risk_from_shelf_life(assigned: DataFrame, as_of: Column, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Expiry risk at the analysis date from shelf-life expiry dates."""
    days = F.datediff(F.col("assigned_expiry_date"), as_of).cast("long")
    return (assigned.where((F.col("week_start_date") == as_of) & F.col("assigned_expiry_date").isNotNull())
            .select("sku_id", "category", F.col("ending_stock").alias("current_stock"),
                    F.col("assigned_expiry_date").alias("expiry_date"), days.alias("days_to_expiry"),
                    (F.col("ending_stock") * F.col("unit_cost")).alias("potential_loss_value"),
                    expiry_bucket(days, p.expiry_edges, p.expiry_labels).alias("expiry_bucket")))
