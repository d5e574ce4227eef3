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
)
SELECT m.country_code, s.category, sum(s.qty_used) AS total_qty_used,
       sum(s.qty_used * s.unit_cost) AS total_value_used, count(DISTINCT s.sku_id) AS sku_count
FROM staged s LEFT JOIN supplier_master m ON s.supplier_id = m.supplier_id
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2
