WITH dedup AS (
    SELECT * FROM stock_snapshots
    QUALIFY row_number() OVER (PARTITION BY sku_id, week_start_date ORDER BY loaded_at DESC) = 1
),
params AS (
    SELECT sku_id, min_order_qty, planned_lead_days,
           planned_weekly_demand * least(greatest(round_even(planned_lead_days / 7.0, 0), 1), 6) * 1.5 AS trigger_level
    FROM sku_master WHERE planned_weekly_demand IS NOT NULL AND planned_lead_days IS NOT NULL
),
orders AS (
    SELECT d.sku_id, d.week_start_date, d.ending_stock, p.trigger_level,
           greatest(CAST(p.min_order_qty AS DOUBLE), 1.8 * p.trigger_level - d.ending_stock) AS order_qty,
           d.lead_time_days
    FROM dedup d JOIN params p ON d.sku_id = p.sku_id
    WHERE d.ending_stock IS NOT NULL AND d.ending_stock < p.trigger_level
)
SELECT sku_id,
       CAST(week_start_date + INTERVAL 1 DAY * (7 * CAST(least(greatest(round_even(lead_time_days / 7.0, 0), 1), 8) AS INTEGER)) AS DATE)
           AS arrival_week,
       sum(order_qty) AS arriving_qty, count(*) AS n_orders
FROM orders WHERE lead_time_days IS NOT NULL GROUP BY 1, 2
