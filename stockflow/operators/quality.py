"""Validation of the feeds: balance, chain continuity, gaps, unknown keys,
load latency, the quarantine of bad snapshot versions and attribute audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import ISO_DATE, parse_iso_date, plain_decimal_text

TOLERANCE = 0.05


def _imbalance():
    return (F.col("beginning_stock") + F.col("qty_received") - F.col("qty_used") - F.col("ending_stock"))


def ledger_balance_check(staged_raw: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Staged rows whose week does not balance (or whose usage is NULL)."""
    imbalance = _imbalance()
    return (staged_raw.where(F.col("qty_used").isNull() | (F.abs(imbalance) > tolerance))
            .select("sku_id", "week_start_date", imbalance.alias("imbalance")))


def snapshot_continuity_check(staged_raw: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Weeks whose opening stock differs from the SKU's previous recorded closing stock."""
    prev = Window.partitionBy("sku_id").orderBy("week_start_date")
    return (staged_raw.select(
        "sku_id", "week_start_date", "beginning_stock",
        F.lag("week_start_date").over(prev).alias("previous_week"),
        F.lag("ending_stock").over(prev).alias("previous_ending_stock"))
        .where(F.col("previous_week").isNotNull()
               & (F.abs(F.col("beginning_stock") - F.col("previous_ending_stock")) > tolerance))
        .select("sku_id", "week_start_date", "previous_week", "previous_ending_stock", "beginning_stock",
                (F.datediff("week_start_date", "previous_week") / 7 - 1).cast("int").alias("gap_weeks")))


def snapshot_gap_report(raw: DataFrame) -> DataFrame:
    """Runs of consecutive missing Mondays inside each SKU's first..last week."""
    weeks = raw.select("sku_id", "week_start_date").distinct()
    prev = Window.partitionBy("sku_id").orderBy("week_start_date")
    return (weeks.withColumn("_prev", F.lag("week_start_date").over(prev))
            .where(F.datediff("week_start_date", "_prev") > 7)
            .select("sku_id", F.date_add("_prev", 7).alias("gap_start"),
                    F.date_sub("week_start_date", 7).alias("gap_end"),
                    (F.datediff("week_start_date", "_prev") / 7 - 1).cast("int").alias("missing_weeks")))


def reference_integrity_check(snapshots: DataFrame, movements: DataFrame,
                              sku_master: DataFrame, supplier_master: DataFrame) -> DataFrame:
    """Keys used by the feeds that the master tables do not know, with the
    number of raw rows carrying each. Counts are aggregated per key before the
    anti join, so a hot key costs one partial aggregate, not a skewed join."""
    suppliers = supplier_master.select("supplier_id")
    skus = sku_master.select("sku_id")

    def unknown(df, column, known, check):
        counted = df.groupBy(column).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col(column).isNotNull())
        return (counted.join(known, column, "left_anti")
                .select(F.lit(check).alias("check"), F.col(column).cast("string").alias("key_value"), "n_rows"))

    return (unknown(snapshots, "supplier_id", suppliers, "snapshot_supplier")
            .unionByName(unknown(sku_master, "supplier_id", suppliers, "master_supplier"))
            .unionByName(unknown(snapshots, "sku_id", skus, "snapshot_sku"))
            .unionByName(unknown(movements, "sku_id", skus, "movement_sku")))


def load_latency_report(raw: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per week: rows loaded, rows loaded over ``late_after_days`` after the
    week closed, the largest delay and the number of corrections (versions
    beyond the first per SKU). Distinct counts are done as two plain
    aggregation levels instead of one multi-distinct Expand."""
    delay = F.datediff(F.to_date("loaded_at"), F.date_add("week_start_date", 7))
    versions = (raw.groupBy("week_start_date", "sku_id", "loaded_at")
                .agg(F.count(F.lit(1)).alias("_rows"), F.first(delay).alias("_delay")))
    per_sku = (versions.groupBy("week_start_date", "sku_id").agg(
        F.sum("_rows").alias("_rows"),
        F.sum(F.when(F.col("_delay") > late_after_days, F.col("_rows")).otherwise(0)).alias("_late"),
        F.max("_delay").alias("_max_delay"),
        F.count(F.lit(1)).alias("_versions")))
    return (per_sku.groupBy("week_start_date").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.sum("_late").cast("long").alias("late_rows"),
        F.max("_max_delay").cast("int").alias("max_delay_days"),
        (F.sum("_versions") - F.count(F.lit(1))).cast("long").alias("corrections"))
        .orderBy("week_start_date"))


def snapshot_quarantine(raw: DataFrame, sku_master: DataFrame, supplier_master: DataFrame,
                        tolerance: float = TOLERANCE) -> DataFrame:
    """Every loaded version (sku_id, week, loaded_at) that breaks a rule, once
    per rule broken: repeated, superseded, bad_expiry, missing_measure,
    negative_stock, unbalanced, unknown_supplier, unknown_sku.

    The row-level rules are evaluated before grouping (copies of a version are
    identical), so versions aggregate plain flags with a partial hash
    aggregate instead of carrying text through the shuffle."""
    key = ["sku_id", "week_start_date", "loaded_at"]
    text = F.trim(F.col("expiry_date"))
    row_rules = {
        "bad_expiry": F.col("expiry_date").isNotNull() & (text != "")
        & (~text.rlike(ISO_DATE) | parse_iso_date("expiry_date").isNull()),
        "missing_measure": F.col("qty_used").isNull() | F.col("unit_cost").isNull() | F.col("lead_time_days").isNull(),
        "negative_stock": F.col("ending_stock") < 0,
        "unbalanced": F.col("qty_used").isNotNull() & (F.abs(_imbalance()) > tolerance),
    }
    versions = raw.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("supplier_id").alias("supplier_id"),
        *[F.max(F.coalesce(rule, F.lit(False))).alias(name) for name, rule in row_rules.items()])
    newest = Window.partitionBy("sku_id", "week_start_date")
    known_supplier = supplier_master.select("supplier_id", F.lit(True).alias("_known_supplier"))
    known_sku = sku_master.select("sku_id", F.lit(True).alias("_known_sku"))
    checks = [("repeated", F.col("n_rows") > 1), ("superseded", F.col("loaded_at") < F.col("_newest"))]
    checks += [(name, F.col(name)) for name in row_rules]
    checks += [("unknown_supplier", F.col("_known_supplier").isNull()), ("unknown_sku", F.col("_known_sku").isNull())]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull())
    return (versions.join(known_supplier, "supplier_id", "left").join(known_sku, "sku_id", "left")
            .withColumn("_newest", F.max("loaded_at").over(newest))
            .select(*key, "n_rows", F.explode(reasons).alias("reason"))
            .select("sku_id", "week_start_date", "loaded_at", "reason", "n_rows"))


def sku_attribute_changes(staged_raw: DataFrame) -> DataFrame:
    """Changes of supplier_id and unit_cost between a SKU's consecutive non-NULL
    values, in week order; values rendered as text (ids as integers, costs with
    one decimal in plain notation). Both attributes come from one window pass."""
    prev = Window.partitionBy("sku_id").orderBy("week_start_date").rowsBetween(Window.unboundedPreceding, -1)
    entries = []
    with_previous = staged_raw.select(
        "sku_id", "week_start_date", "supplier_id", "unit_cost",
        F.last("supplier_id", ignorenulls=True).over(prev).alias("_old_supplier_id"),
        F.last("unit_cost", ignorenulls=True).over(prev).alias("_old_unit_cost"))
    for attribute, render in (("supplier_id", lambda c: c.cast("string")),
                              ("unit_cost", plain_decimal_text)):
        new = F.col(attribute)
        old = F.col(f"_old_{attribute}")
        entries.append(F.struct(
            F.lit(attribute).alias("attribute"),
            (new.isNotNull() & old.isNotNull() & (new != old)).alias("changed"),
            render(old).alias("old_value"), render(new).alias("new_value")))
    return (with_previous.select("sku_id", "week_start_date", F.explode(F.array(*entries)).alias("_c"))
            .where(F.col("_c.changed"))
            .select("sku_id", "_c.attribute", "week_start_date", "_c.old_value", "_c.new_value"))
