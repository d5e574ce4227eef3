WITH dedup AS (
    SELECT * FROM stock_snapshots
    QUALIFY row_number() OVER (PARTITION BY sku_id, week_start_date ORDER BY loaded_at DESC) = 1
),
staged AS (
    SELECT d.week_start_date, d.sku_id, d.sku_name,
           coalesce(m.category, trim(d.category)) AS category,
           d.warehouse_id, d.supplier_id, d.beginning_stock, d.qty_received, d.qty_used,
           d.ending_stock, d.unit_cost, d.lead_time_days, d.min_order_qty,
           CASE WHEN regexp_full_match(trim(d.expiry_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(trim(d.expiry_date) AS DATE) END AS expiry_date,
           d.ending_stock * d.unit_cost AS stock_value,
           CASE WHEN d.ending_stock = 0 THEN 1 ELSE 0 END AS is_stockout
    FROM dedup d LEFT JOIN sku_master m ON d.sku_id = m.sku_id
),
last AS (SELECT max(week_start_date) AS last_date FROM stock_snapshots),
stats AS (
    SELECT sku_id,
           arg_max(sku_name, week_start_date) FILTER (WHERE sku_name IS NOT NULL) AS sku_name,
           arg_max(category, week_start_date) FILTER (WHERE category IS NOT NULL) AS category,
           arg_max(warehouse_id, week_start_date) FILTER (WHERE warehouse_id IS NOT NULL) AS warehouse_id,
           arg_max(supplier_id, week_start_date) FILTER (WHERE supplier_id IS NOT NULL) AS supplier_id,
           arg_max(unit_cost, week_start_date) FILTER (WHERE unit_cost IS NOT NULL) AS unit_cost,
           avg(qty_used) AS avg_weekly_demand,
           stddev_samp(qty_used) AS demand_std,
           avg(lead_time_days) AS lead_time_avg_days,
           stddev_samp(lead_time_days) AS lead_time_std_days,
           sum(qty_used) AS total_qty_used,
           sum(qty_used * unit_cost) AS total_value_used,
           CAST(sum(is_stockout) AS BIGINT) AS weeks_stockout_count,
           count(*) AS weeks_recorded,
           avg(ending_stock) AS avg_stock_level,
           max(CASE WHEN week_start_date = (SELECT last_date FROM last) THEN ending_stock END) AS current_stock,
           bool_or(week_start_date = (SELECT last_date FROM last)) AS at_last
    FROM staged GROUP BY sku_id
),
abc AS (
    SELECT sku_id, coalesce(total_value_used, 0) AS usage_value,
           sum(coalesce(total_value_used, 0)) OVER (ORDER BY coalesce(total_value_used, 0) DESC, sku_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             / nullif(sum(coalesce(total_value_used, 0)) OVER (), 0) AS cum_pct_value
    FROM stats
),
classes AS (
    SELECT *, CASE WHEN cum_pct_value <= 0.80 THEN 'A' WHEN cum_pct_value <= 0.95 THEN 'B' ELSE 'C' END AS abc_class
    FROM abc
)
SELECT sku_id, usage_value, cum_pct_value, abc_class FROM classes
