"""Purchase orders: what arrived, how reliably, and what is still to come.

Order lines and goods receipts meet on the order line's number, which is spread
evenly, so a SKU or supplier with a large share of all orders is no hot key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import expiry_bucket, monday_of
from stockflow.operators.ledger import movement_is_clean
from stockflow.policy import DEFAULT_PERIOD, DEFAULT_POLICY, Period, Policy

#: Less than this much of an order line still missing counts as delivered.
TOLERANCE = 0.05


def clean_receipts(movements: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Valid goods receipts, each movement once."""
    return (movements.where(movement_is_clean(period) & (F.upper(F.trim("movement_type")) == "RECEIPT"))
            .select("movement_id", "sku_id", "moved_at", "quantity").distinct())


def settled_lines(orders: DataFrame, links: DataFrame, movements: DataFrame, sku_master: DataFrame,
                  period: Period = DEFAULT_PERIOD) -> DataFrame:
    """One row per order line in its newest version, with its due date, what is
    received and open, and its number of receipts and of late ones. A receipt is
    late if it took more days than the SKU's planned lead time."""
    newest = Window.partitionBy("po_line_id").orderBy(F.col("loaded_at").desc())
    lines = (orders.withColumn("_version", F.row_number().over(newest)).where(F.col("_version") == 1)
             .select("po_line_id", "sku_id", "supplier_id", "ordered_on", "ordered_qty"))
    receipts = (clean_receipts(movements, period).drop("sku_id")
                .join(links.where(F.col("po_line_id").isNotNull()).select("movement_id", "po_line_id").distinct(), "movement_id"))
    days = F.datediff(F.col("moved_at").cast("date"), "ordered_on")
    ordered = (lines.join(sku_master.select("sku_id", "planned_lead_days"), "sku_id", "left")
               .join(receipts, "po_line_id", "left")
               .groupBy("po_line_id", "sku_id", "supplier_id", "ordered_on", "ordered_qty", "planned_lead_days")
               .agg(F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("received_qty"),
                    F.min("moved_at").cast("date").alias("first_receipt_on"),
                    F.max("moved_at").cast("date").alias("last_receipt_on"),
                    F.count("movement_id").alias("receipts"),
                    F.count_if(days > F.col("planned_lead_days")).alias("late_receipts")))
    missing = F.col("ordered_qty") - F.col("received_qty")
    return (ordered.withColumn("due_on", F.date_add("ordered_on", F.floor("planned_lead_days").cast("int")))
            .withColumn("open_qty", F.when(missing < TOLERANCE, 0.0).otherwise(missing)))


def purchase_order_fulfilment(lines: DataFrame, today: dt.date) -> DataFrame:
    """Each order line's state: received, overdue (due before ``today``) or open."""
    status = (F.when(F.col("open_qty") == 0, "received")
              .when(F.col("due_on") < F.lit(today), "overdue").otherwise("open"))
    return lines.select("po_line_id", "sku_id", "supplier_id", "ordered_on", "due_on", "ordered_qty", "received_qty",
                        "open_qty", "last_receipt_on", status.alias("status"))


def supplier_delivery_reliability(lines: DataFrame, today: dt.date) -> DataFrame:
    """Per supplier: receipts, the share of them that came late, and how much of
    the quantity due before ``today`` was delivered. Receipts without a planned
    lead time are not judged."""
    due = F.col("due_on") < F.lit(today)
    judged = F.when(F.col("planned_lead_days").isNotNull(), F.col("receipts")).otherwise(0)
    delivered, ordered = (F.sum(F.when(due, c)) for c in (F.col("ordered_qty") - F.col("open_qty"), F.col("ordered_qty")))
    return (lines.groupBy("supplier_id")
            .agg(F.sum("receipts").alias("receipts"), F.sum(judged).alias("judged_receipts"),
                 F.sum("late_receipts").alias("late_receipts"), F.try_divide(delivered, ordered).alias("fill_rate"))
            .select("supplier_id", "receipts", "judged_receipts", "late_receipts",
                    F.try_divide("late_receipts", "judged_receipts").alias("late_share"), "fill_rate"))


def stockout_projection(skus: DataFrame, fulfilment: DataFrame, as_of: Column, weeks: int = 52) -> DataFrame:
    """The week in which each SKU runs out at its mean usage, with and without its
    open orders, within ``weeks`` after ``as_of``.

    ``skus`` has ``sku_id``, ``current_stock`` and ``avg_weekly_demand``. Orders
    due earlier arrive in the first week; overdue ones are not relied on.
    """
    week = F.greatest((F.datediff(monday_of("due_on"), "as_of") / 7).cast("int"), F.lit(1))
    incoming = (fulfilment.where((F.col("status") == "open") & F.col("due_on").isNotNull())
                .groupBy("sku_id", "due_on").agg(F.sum("open_qty").alias("qty"))
                .withColumn("as_of", as_of).withColumn("week", week).where(F.col("week") <= weeks)
                .groupBy("sku_id", "week").agg(F.sum("qty").alias("qty"))
                # At most one entry per week.
                .groupBy("sku_id").agg(F.map_from_entries(F.collect_list(F.struct("week", "qty"))).alias("arrivals"),
                                       F.sum("qty").alias("incoming_qty")))

    def first_short_week(arrival):
        def step(state, k):
            stock = state["stock"] + arrival(k) - F.col("avg_weekly_demand")
            # Rounded, so that stock used up exactly is not below 0.
            return F.struct(stock.alias("stock"), F.coalesce(state["week"], F.when(F.round(stock, 6) < 0, k)).alias("week"))
        start = F.struct(F.col("current_stock").alias("stock"), F.lit(None).cast("int").alias("week"))
        found = F.aggregate(F.sequence(F.lit(1), F.lit(weeks)), start, step, lambda state: state["week"])
        return F.date_add("as_of", 7 * found)

    return (skus.where(F.col("current_stock").isNotNull()).join(incoming, "sku_id", "left").withColumn("as_of", as_of)
            .select("sku_id", "current_stock", "avg_weekly_demand", F.coalesce("incoming_qty", F.lit(0.0)).alias("incoming_qty"),
                    first_short_week(lambda k: F.coalesce(F.try_element_at("arrivals", k), F.lit(0.0))).alias("stockout_week"),
                    first_short_week(lambda k: F.lit(0.0)).alias("stockout_week_without_orders")))


def purchase_run(skus: DataFrame, fulfilment: DataFrame, sku_master: DataFrame, supplier_master: DataFrame) -> DataFrame:
    """What to order today: SKUs whose stock, with the open orders on their way,
    is below the reorder point, each with its supplier and the quantity to order.

    ``skus`` has ``sku_id``, ``supplier_id``, ``current_stock``, ``reorder_point``,
    ``eoq`` and ``unit_cost``. Overdue orders are not relied on. An order is at least
    the minimum order quantity.
    """
    incoming = fulfilment.where(F.col("status") == "open").groupBy("sku_id").agg(F.sum("open_qty").alias("incoming_qty"))
    minimum = sku_master.select("sku_id", F.col("min_order_qty").cast("double").alias("_minimum"))
    suppliers = supplier_master.select("supplier_id", F.when(F.col("is_active"), "active").otherwise("inactive").alias("_status"))
    return (skus.join(incoming, "sku_id", "left").withColumn("incoming_qty", F.coalesce("incoming_qty", F.lit(0.0)))
            .withColumn("stock_position", F.col("current_stock") + F.col("incoming_qty"))
            .where(F.col("stock_position") < F.col("reorder_point"))
            .join(minimum, "sku_id", "left").join(suppliers, "supplier_id", "left")
            .withColumn("order_qty", F.greatest("eoq", "_minimum"))
            .select("sku_id", "supplier_id", F.coalesce("_status", F.lit("unknown")).alias("supplier_status"), "stock_position",
                    "incoming_qty", "reorder_point", "order_qty", (F.col("order_qty") * F.col("unit_cost")).alias("order_value")))


def stockout_causes(staged: DataFrame, lines: DataFrame) -> DataFrame:
    """Each stockout (successive recorded weeks of a SKU without stock), the order
    line whose delivery came next, and what that line says about the cause.

    Stockouts and deliveries are put in one order per SKU, latest first, so that the
    delivery after a stockout is the last one seen. Deliveries of a SKU on the same
    day are reduced to one before, so a SKU has at most one row per day.
    """
    weeks = Window.partitionBy("sku_id").orderBy("week_start_date")
    stockouts = (staged.select("sku_id", "week_start_date", F.coalesce(F.col("ending_stock") == 0, F.lit(False)).alias("_out"))
                 .withColumn("_run", F.count_if(~F.col("_out")).over(weeks)).where("_out")
                 .groupBy("sku_id", "_run")
                 .agg(F.min("week_start_date").alias("week_start_date"), F.count(F.lit(1)).alias("weeks_out"))
                 .withColumn("_day", F.date_add("week_start_date", 6)))
    line = F.struct("po_line_id", "ordered_on", "due_on", F.col("first_receipt_on").alias("arrived_on"))
    deliveries = (lines.where(F.col("first_receipt_on").isNotNull())
                  .groupBy("sku_id", F.col("first_receipt_on").alias("_day")).agg(F.min(line).alias("_line")))
    # On the same day the stockout goes first: only a later delivery can end it.
    latest_first = (Window.partitionBy("sku_id").orderBy(F.col("_day").desc(), F.col("_line").isNotNull())
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cause = (F.when(F.col("_next").isNull(), "no_delivery").when(F.col("_next.due_on") <= F.col("_day"), "late_delivery")
             .when(F.col("_next.ordered_on") <= F.col("_day"), "ordered_late").otherwise("not_ordered"))
    return (stockouts.drop("_run").unionByName(deliveries, allowMissingColumns=True)
            .withColumn("_next", F.last("_line", ignorenulls=True).over(latest_first))
            .where(F.col("week_start_date").isNotNull())
            .select("sku_id", "week_start_date", "weeks_out", cause.alias("cause"), "_next.*"))


def perishable_skus(sku_master: DataFrame, shelf_life: DataFrame) -> DataFrame:
    """Master rows of perishable categories, with ``shelf_life_days``."""
    lives = shelf_life.select(F.lower(F.trim("category")).alias("_category"), "shelf_life_days")
    return sku_master.join(lives, F.lower(F.trim(sku_master["category"])) == F.col("_category")).drop("_category")


def batch_expiry_risk(movements: DataFrame, ledger: DataFrame, perishable: DataFrame, period: Period = DEFAULT_PERIOD,
                      p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Received batches still on hand at the period's last week, first in, first
    out, with their expiry and value.

    What later weeks brought comes from the ledger's weekly rows, so that single
    batches are put in order only within a SKU's week, however many a SKU has.
    """
    by_week = Window.partitionBy("sku_id").orderBy(F.col("week_start_date").desc())
    earlier = by_week.rowsBetween(Window.unboundedPreceding, -1)
    held = (ledger.select("sku_id", "week_start_date",
                          F.first("ending_stock").over(by_week).alias("on_hand"),
                          F.coalesce(F.sum("qty_received").over(earlier), F.lit(0.0)).alias("later_weeks"))
            .where(F.col("on_hand") - F.col("later_weeks") > TOLERANCE))
    in_week = (Window.partitionBy("sku_id", "week_start_date").orderBy(F.col("moved_at").desc(), F.col("movement_id").desc())
               .rowsBetween(Window.unboundedPreceding, -1))
    left = F.least("quantity", F.col("on_hand") - F.col("later_weeks") - F.coalesce(F.sum("quantity").over(in_week), F.lit(0.0)))
    days = F.datediff("expiry_date", F.lit(period.end)).cast("long")
    return (clean_receipts(movements, period).withColumn("week_start_date", monday_of("moved_at"))
            .join(held, ["sku_id", "week_start_date"]).withColumn("qty_left", left).where(F.col("qty_left") > TOLERANCE)
            .join(perishable.select("sku_id", "unit_cost", "shelf_life_days"), "sku_id")
            .withColumn("received_on", F.col("moved_at").cast("date"))
            .withColumn("expiry_date", F.date_add("received_on", F.col("shelf_life_days")))
            .select("movement_id", "sku_id", "received_on", "qty_left", "expiry_date", days.alias("days_to_expiry"),
                    (F.col("qty_left") * F.col("unit_cost")).alias("potential_loss_value"),
                    expiry_bucket(days, p.expiry_edges, p.expiry_labels).alias("expiry_bucket")))
