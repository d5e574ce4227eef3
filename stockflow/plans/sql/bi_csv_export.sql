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
risk AS (
    SELECT sku_id, sku_name, category, warehouse_id, ending_stock AS current_stock, expiry_date,
           CAST(date_diff('day', (SELECT last_date FROM last), expiry_date) AS BIGINT) AS days_to_expiry,
           stock_value AS potential_loss_value
    FROM staged
    WHERE week_start_date = (SELECT last_date FROM last) AND expiry_date IS NOT NULL AND ending_stock > 0
),
risk_b AS (
    SELECT *, CASE WHEN days_to_expiry <= 0 THEN 'Expired' WHEN days_to_expiry <= 30 THEN '0-30 hari'
                   WHEN days_to_expiry <= 60 THEN '31-60 hari' WHEN days_to_expiry <= 90 THEN '61-90 hari'
                   ELSE '90+ hari' END AS expiry_bucket
    FROM risk
)
SELECT 'fct_inventory_weekly' AS output_name, 'week_start_date,sku_id,sku_name,category,warehouse_id,supplier_id,beginning_stock,qty_received,qty_used,ending_stock,unit_cost,lead_time_days,min_order_qty,expiry_date,stock_value,is_stockout' AS header, (SELECT count(*) FROM staged) AS row_count
UNION ALL SELECT 'dim_sku_summary', 'sku_id,sku_name,category,warehouse_id,supplier_id,unit_cost,avg_weekly_demand,demand_std,lead_time_avg_days,lead_time_std_days,total_qty_used,total_value_used,weeks_stockout_count,weeks_recorded,avg_stock_level,current_stock,lead_time_weeks,safety_stock,reorder_point,eoq,turnover_ratio,days_of_stock_remaining,abc_class,cum_pct_value,is_slow_mover,stock_status', (SELECT count(DISTINCT sku_id) FROM staged)
UNION ALL SELECT 'dim_supplier_performance', 'supplier_id,sku_count,avg_lead_time_days,lead_time_std_days,max_lead_time_days', (SELECT count(DISTINCT supplier_id) FROM staged)
UNION ALL SELECT 'fct_expiry_risk', 'sku_id,sku_name,category,warehouse_id,current_stock,expiry_date,days_to_expiry,potential_loss_value,expiry_bucket', (SELECT count(*) FROM risk_b)
UNION ALL SELECT 'fct_weekly_trend_national', 'week_start_date,total_qty_used,total_qty_received,total_stock_value,stockout_sku_count,active_sku_count', (SELECT count(DISTINCT week_start_date) FROM staged)
