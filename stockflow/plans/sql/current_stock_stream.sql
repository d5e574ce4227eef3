WITH dedup AS (
    SELECT * FROM stock_snapshots
    QUALIFY row_number() OVER (PARTITION BY sku_id, week_start_date ORDER BY loaded_at DESC) = 1
)
SELECT sku_id, max(week_start_date) AS latest_week, arg_max(ending_stock, week_start_date) AS ending_stock
FROM dedup GROUP BY sku_id
