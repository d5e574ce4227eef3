WITH dedup AS (
    SELECT * FROM stock_snapshots
    QUALIFY row_number() OVER (PARTITION BY sku_id, week_start_date ORDER BY loaded_at DESC) = 1
)
SELECT sku_id, week_start_date, qty_used,
       avg(qty_used) OVER (PARTITION BY sku_id ORDER BY week_start_date
                           RANGE BETWEEN INTERVAL 21 DAY PRECEDING AND CURRENT ROW) AS moving_avg_4w
FROM dedup
