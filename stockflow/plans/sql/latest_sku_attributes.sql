WITH dedup AS (
    SELECT * FROM stock_snapshots
    QUALIFY row_number() OVER (PARTITION BY sku_id, week_start_date ORDER BY loaded_at DESC) = 1
)
SELECT sku_id,
       arg_max(sku_name, week_start_date) FILTER (WHERE sku_name IS NOT NULL) AS sku_name,
       trim(arg_max(category, week_start_date) FILTER (WHERE category IS NOT NULL)) AS category,
       arg_max(warehouse_id, week_start_date) FILTER (WHERE warehouse_id IS NOT NULL) AS warehouse_id,
       arg_max(supplier_id, week_start_date) FILTER (WHERE supplier_id IS NOT NULL) AS supplier_id,
       arg_max(unit_cost, week_start_date) FILTER (WHERE unit_cost IS NOT NULL) AS unit_cost,
       arg_max(min_order_qty, week_start_date) FILTER (WHERE min_order_qty IS NOT NULL) AS min_order_qty,
       max(week_start_date) AS last_week
FROM dedup GROUP BY sku_id
