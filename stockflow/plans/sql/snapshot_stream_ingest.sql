WITH dedup AS (
    SELECT * FROM stock_snapshots
    QUALIFY row_number() OVER (PARTITION BY sku_id, week_start_date ORDER BY loaded_at DESC) = 1
)
SELECT week_start_date, sku_id, qty_used, ending_stock, unit_cost, lead_time_days, expiry_date, loaded_at FROM dedup
