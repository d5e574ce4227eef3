WITH dedup AS (
    SELECT * FROM stock_snapshots
    QUALIFY row_number() OVER (PARTITION BY sku_id, week_start_date ORDER BY loaded_at DESC) = 1
),
perf AS (
    SELECT supplier_id, count(DISTINCT sku_id) AS sku_count, avg(lead_time_days) AS avg_lead_time_days,
           stddev_samp(lead_time_days) AS lead_time_std_days, max(lead_time_days) AS max_lead_time_days
    FROM dedup GROUP BY supplier_id
),
v AS (SELECT supplier_id, sum(qty_used * unit_cost) AS usage_value FROM dedup GROUP BY supplier_id)
SELECT p.supplier_id, m.supplier_name, m.country_code, m.is_active, p.sku_count, p.avg_lead_time_days,
       p.lead_time_std_days, p.max_lead_time_days, v.usage_value
FROM perf p LEFT JOIN supplier_master m ON p.supplier_id = m.supplier_id
LEFT JOIN v ON p.supplier_id = v.supplier_id
