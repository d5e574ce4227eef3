WITH dedup AS (
    SELECT * FROM stock_snapshots
    QUALIFY row_number() OVER (PARTITION BY sku_id, week_start_date ORDER BY loaded_at DESC) = 1
),
perf AS (
    SELECT supplier_id, count(DISTINCT sku_id) AS sku_count, avg(lead_time_days) AS avg_lead_time_days,
           stddev_samp(lead_time_days) AS lead_time_std_days, max(lead_time_days) AS max_lead_time_days
    FROM dedup GROUP BY supplier_id
)
SELECT * FROM perf ORDER BY avg_lead_time_days ASC NULLS LAST, supplier_id
