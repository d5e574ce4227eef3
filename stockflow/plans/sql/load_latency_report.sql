WITH r AS (
    SELECT *, date_diff('day', CAST(week_start_date + INTERVAL 7 DAY AS DATE), CAST(loaded_at AS DATE)) AS delay_days
    FROM stock_snapshots
)
SELECT week_start_date, count(*) AS n_rows, count(*) FILTER (WHERE delay_days > 7) AS late_rows,
       CAST(max(delay_days) AS INTEGER) AS max_delay_days,
       count(DISTINCT (sku_id, loaded_at)) - count(DISTINCT sku_id) AS corrections
FROM r GROUP BY week_start_date ORDER BY week_start_date
