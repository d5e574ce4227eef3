"""The goods-movement log and the stock ledger built from it.

Skew: one SKU can carry a large share of all movements. Nothing here shuffles
raw movements by SKU: dedup shuffles by movement id (unique), and the weekly
totals aggregate partially on the map side before shuffling, so the hot SKU
arrives at the reducer as at most one row per week per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.functions.columns import monday_of
from stockflow.policy import DEFAULT_PERIOD, DEFAULT_POLICY, Period, Policy

MOVEMENT_TYPES = ("ISSUE", "RECEIPT")
# Exact arithmetic for the running stock: quantities carry one decimal, and
# the stockout test compares the ending stock with 0 exactly.
QTY = T.DecimalType(38, 6)


def movement_reason(period: Period):
    kind = F.upper(F.trim(F.col("movement_type")))
    q = F.col("quantity")
    start = F.lit(period.start).cast("timestamp_ntz")
    end = F.lit(period.end_exclusive).cast("timestamp_ntz")
    return (F.when(~kind.isin(*MOVEMENT_TYPES) | kind.isNull(), "unknown_type")
            .when(q.isNull(), "missing_quantity")
            .when(q <= 0, "non_positive_quantity")
            .when((F.col("moved_at") < start) | (F.col("moved_at") >= end), "out_of_period"))


def movement_is_clean(period: Period = DEFAULT_PERIOD):
    """The staging checks as one conjunction (true exactly when
    ``movement_reason`` is NULL); the quantity and date terms are simple
    comparisons, so Spark pushes them into the Parquet scan."""
    q = F.col("quantity")
    return (F.upper(F.trim(F.col("movement_type"))).isin(*MOVEMENT_TYPES) & q.isNotNull() & (q > 0)
            & (F.col("moved_at") >= F.lit(period.start).cast("timestamp_ntz"))
            & (F.col("moved_at") < F.lit(period.end_exclusive).cast("timestamp_ntz")))


def validate_movements(raw: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """One row per distinct movement with ``n_rows`` (raw copies) and
    ``reason`` (the first failed check, NULL when clean).

    Copies of a movement are identical rows, so grouping on every column
    removes them with a hash aggregate that also dedups map-side.
    """
    cols = raw.columns
    return (raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("reason", movement_reason(period)))


def movement_staging(validated: DataFrame) -> DataFrame:
    """Clean movements: normalised type, Monday week of the movement."""
    return (validated.where(F.col("reason").isNull())
            .select("movement_id", "sku_id", "warehouse_id", "moved_at",
                    monday_of("moved_at").alias("week_start_date"),
                    F.upper(F.trim(F.col("movement_type"))).alias("movement_type"),
                    "quantity", "doc_ref", "loaded_at"))


def movement_quarantine(validated: DataFrame) -> DataFrame:
    """Rejected movements with the first rule each breaks."""
    return (validated.where(F.col("reason").isNotNull())
            .select("movement_id", "sku_id", "moved_at", "movement_type", "quantity", "reason", "n_rows"))


def write_staged_movements(validated: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write clean and rejected movements in one job, partitioned by status
    (``status=clean`` and ``status=rejected`` under ``out_dir``, replacing
    earlier runs); returns (clean movements, rejected movements) read back."""
    clean_cols = movement_staging(validated).columns
    rejected_cols = movement_quarantine(validated).columns
    clean = F.col("reason").isNull()
    kind = F.when(clean, F.upper(F.trim(F.col("movement_type")))).otherwise(F.col("movement_type"))
    both = validated.withColumns({
        "week_start_date": monday_of("moved_at"),
        "movement_type": kind,
        "status": F.when(clean, "clean").otherwise("rejected"),
    })
    both.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    spark = validated.sparkSession
    stored = spark.read.parquet(out_dir)
    return (stored.where(F.col("status") == "clean").select(clean_cols),
            stored.where(F.col("status") == "rejected").select(rejected_cols))


def movement_weekly_totals(staged_moves: DataFrame) -> DataFrame:
    """Weekly demand (issues), receipts and movement count per SKU."""
    kind = F.col("movement_type")
    return (staged_moves.groupBy("sku_id", "week_start_date").agg(
        F.sum(F.when(kind == "ISSUE", F.col("quantity")).otherwise(0.0)).alias("demand"),
        F.sum(F.when(kind == "RECEIPT", F.col("quantity")).otherwise(0.0)).alias("received"),
        F.count(F.lit(1)).alias("n_movements")))


def weekly_totals_from_log(raw: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """movement_weekly_totals straight from the raw log, for jobs that need
    only the totals: rows failing a check are dropped row by row (copies are
    identical, so they pass or fail together), and copies are removed by a
    distinct over the five narrow columns the totals need, which dedups on the
    map side and never shuffles the free-text columns."""
    once = (raw.where(movement_is_clean(period))
            .select("movement_id", "sku_id", monday_of("moved_at").alias("week_start_date"),
                    F.upper(F.trim(F.col("movement_type"))).alias("movement_type"), "quantity")
            .distinct())
    return movement_weekly_totals(once)


def week_grid(skus: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Every SKU row crossed with every Monday of the period (generated per row
    with ``sequence``, so no cross join and no driver-side calendar)."""
    mondays = F.sequence(F.lit(period.start), F.lit(period.end), F.expr("INTERVAL 7 DAYS"))
    return skus.withColumn("week_start_date", F.explode(mondays))


def stock_ledger(weekly: DataFrame, sku_master: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Dense SKU x week ledger from weekly demand and receipts and the opening
    stock. Usage is capped by what is available; unmet demand is lost.

    The grid rows (every master SKU x every Monday) and the weekly totals are
    unioned, hash-partitioned by SKU once, and collapsed per SKU-week; the
    per-SKU window then needs no further exchange. Totals of SKUs missing from
    the master carry no opening stock and are dropped.

    The recursion ending_t = max(0, ending_{t-1} + received_t - demand_t) has a
    closed form: with S_t = opening + running sum of (received - demand),
    ending_t = S_t - min(0, min_{j<=t} S_j). So one ordered window per SKU
    computes it, with no loop; decimals keep it exact.
    """
    zero = F.lit(0).cast(QTY)
    grid = (week_grid(sku_master.select("sku_id", F.col("opening_stock").cast(QTY).alias("_open")), period)
            .select("sku_id", "week_start_date", "_open", zero.alias("demand"), zero.alias("received")))
    flows = weekly.select("sku_id", "week_start_date", F.lit(None).cast(QTY).alias("_open"),
                          F.col("demand").cast(QTY).alias("demand"), F.col("received").cast(QTY).alias("received"))
    dense = (grid.unionByName(flows).repartition("sku_id")
             .groupBy("sku_id", "week_start_date")
             .agg(F.max("_open").alias("_open"), F.sum("demand").alias("demand"), F.sum("received").alias("received"))
             .where(F.col("_open").isNotNull()))
    upto = (Window.partitionBy("sku_id").orderBy("week_start_date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prev = Window.partitionBy("sku_id").orderBy("week_start_date")
    level = F.col("_open") + F.sum(F.col("received") - F.col("demand")).over(upto)
    ledger = (dense.withColumn("_level", level)
              .withColumn("ending_stock", F.col("_level") - F.least(zero, F.min("_level").over(upto)))
              .withColumn("beginning_stock", F.coalesce(F.lag("ending_stock").over(prev), F.col("_open")))
              .withColumn("qty_used", F.least(F.col("demand"), F.col("beginning_stock") + F.col("received"))))
    return ledger.select(
        "sku_id", "week_start_date",
        F.col("beginning_stock").cast("double").alias("beginning_stock"),
        F.col("received").cast("double").alias("qty_received"),
        F.col("demand").cast("double").alias("demand"),
        F.col("qty_used").cast("double").alias("qty_used"),
        (F.col("beginning_stock") + F.col("received") - F.col("qty_used")).cast("double").alias("ending_stock"),
        (F.col("demand") - F.col("qty_used")).cast("double").alias("lost_demand"))


def ledger_snapshot_reconciliation(staged_raw: DataFrame, ledger: DataFrame,
                                   tolerance: float = 0.05) -> DataFrame:
    """SKU-weeks where the snapshot's ending stock and the ledger's disagree by
    more than ``tolerance``, or the snapshot has no ledger row or no stock."""
    snap = staged_raw.select("sku_id", "week_start_date", F.col("ending_stock").alias("snapshot_ending_stock"))
    led = ledger.select("sku_id", "week_start_date", F.col("ending_stock").alias("ledger_ending_stock"),
                        F.lit(True).alias("_in_ledger"))
    diff = F.col("snapshot_ending_stock") - F.col("ledger_ending_stock")
    return (snap.join(led, ["sku_id", "week_start_date"], "left")
            .where(F.col("_in_ledger").isNull() | F.col("snapshot_ending_stock").isNull()
                   | (F.abs(diff) > tolerance))
            .select("sku_id", "week_start_date", "snapshot_ending_stock", "ledger_ending_stock",
                    diff.alias("difference")))


def ledger_stock_status(ledger: DataFrame, sku_master: DataFrame, p: Policy = DEFAULT_POLICY,
                        period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Stock status from the movement ledger and the master's planned lead times."""
    stats = ledger.groupBy("sku_id").agg(
        F.avg("qty_used").alias("avg_weekly_demand"),
        F.stddev_samp("qty_used").alias("demand_std"),
        F.max(F.when(F.col("week_start_date") == F.lit(period.end), F.col("ending_stock"))).alias("current_stock"))
    lead_weeks = F.col("planned_lead_days") / F.lit(7.0)
    safety = F.lit(p.z) * F.col("demand_std") * F.sqrt(lead_weeks)
    rop = F.col("avg_weekly_demand") * lead_weeks + F.col("safety_stock")
    cur = F.col("current_stock")
    return (stats.join(sku_master.select("sku_id", "planned_lead_days"), "sku_id", "left")
            .withColumn("safety_stock", safety)
            .withColumn("reorder_point", rop)
            .withColumn("stock_status", F.when(cur < F.col("reorder_point"), "Understock")
                        .when(cur > F.col("reorder_point") * F.lit(p.overstock_multiple), "Overstock")
                        .otherwise("Optimal"))
            .select("sku_id", "avg_weekly_demand", "demand_std", "current_stock", "safety_stock",
                    "reorder_point", "stock_status"))
