WITH dedup AS (
    SELECT * FROM stock_snapshots
    QUALIFY row_number() OVER (PARTITION BY sku_id, week_start_date ORDER BY loaded_at DESC) = 1
)
SELECT sku_id, week_start_date, beginning_stock + qty_received - qty_used - ending_stock AS imbalance
FROM dedup
WHERE qty_used IS NULL OR abs(beginning_stock + qty_received - qty_used - ending_stock) > 0.05
