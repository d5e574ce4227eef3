WITH dedup AS (
    SELECT * FROM stock_snapshots
    QUALIFY row_number() OVER (PARTITION BY sku_id, week_start_date ORDER BY loaded_at DESC) = 1
),
p AS (
    SELECT sku_id, week_start_date, beginning_stock,
           lag(week_start_date) OVER (PARTITION BY sku_id ORDER BY week_start_date) AS previous_week,
           lag(ending_stock) OVER (PARTITION BY sku_id ORDER BY week_start_date) AS previous_ending_stock
    FROM dedup
)
SELECT sku_id, week_start_date, previous_week, previous_ending_stock, beginning_stock,
       CAST(date_diff('day', previous_week, week_start_date) / 7 - 1 AS INTEGER) AS gap_weeks
FROM p WHERE previous_week IS NOT NULL AND abs(beginning_stock - previous_ending_stock) > 0.05
