WITH dedup AS (
    SELECT * FROM stock_snapshots
    QUALIFY row_number() OVER (PARTITION BY sku_id, week_start_date ORDER BY loaded_at DESC) = 1
),
last AS (SELECT max(week_start_date) AS last_date FROM stock_snapshots)
SELECT sku_id, max(CASE WHEN week_start_date = (SELECT last_date FROM last) THEN ending_stock END) AS current_stock
FROM dedup GROUP BY sku_id
