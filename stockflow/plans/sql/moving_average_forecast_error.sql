WITH dedup AS (
    SELECT * FROM stock_snapshots
    QUALIFY row_number() OVER (PARTITION BY sku_id, week_start_date ORDER BY loaded_at DESC) = 1
),
f AS (
    SELECT sku_id, qty_used,
           avg(qty_used) OVER (PARTITION BY sku_id ORDER BY week_start_date
                               RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING) AS fc
    FROM dedup
),
a AS (SELECT sku_id, CASE WHEN fc IS NOT NULL AND qty_used > 0 THEN abs(qty_used - fc) / qty_used END AS ape FROM f)
SELECT sku_id, count(ape) AS scored_weeks, avg(ape) AS mape FROM a GROUP BY sku_id
