SELECT sku_id, week_start_date, qty_used, ending_stock, loaded_at
FROM stock_snapshots WHERE loaded_at <= TIMESTAMP '2026-01-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY sku_id, week_start_date ORDER BY loaded_at DESC) = 1
