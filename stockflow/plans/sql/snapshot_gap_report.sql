WITH w AS (SELECT DISTINCT sku_id, week_start_date FROM stock_snapshots),
p AS (SELECT *, lag(week_start_date) OVER (PARTITION BY sku_id ORDER BY week_start_date) AS prev FROM w)
SELECT sku_id, CAST(prev + INTERVAL 7 DAY AS DATE) AS gap_start, CAST(week_start_date - INTERVAL 7 DAY AS DATE) AS gap_end,
       CAST(date_diff('day', prev, week_start_date) / 7 - 1 AS INTEGER) AS missing_weeks
FROM p WHERE date_diff('day', prev, week_start_date) > 7
