WITH dedup AS (
    SELECT * FROM stock_snapshots
    QUALIFY row_number() OVER (PARTITION BY sku_id, week_start_date ORDER BY loaded_at DESC) = 1
),
a AS (SELECT sku_id, week_start_date, min(loaded_at) AS alerted_at FROM stock_snapshots WHERE ending_stock = 0 GROUP BY 1, 2)
SELECT a.sku_id, a.week_start_date, a.alerted_at, coalesce(d.ending_stock <> 0, false) AS cleared
FROM a JOIN dedup d ON a.sku_id = d.sku_id AND a.week_start_date = d.week_start_date
