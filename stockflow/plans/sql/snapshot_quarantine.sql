WITH v AS (
    SELECT sku_id, week_start_date, loaded_at, count(*) AS n_rows,
           any_value(supplier_id) AS supplier_id, any_value(beginning_stock) AS beginning_stock,
           any_value(qty_received) AS qty_received, any_value(qty_used) AS qty_used,
           any_value(ending_stock) AS ending_stock, any_value(unit_cost) AS unit_cost,
           any_value(lead_time_days) AS lead_time_days, any_value(expiry_date) AS expiry_date
    FROM stock_snapshots GROUP BY sku_id, week_start_date, loaded_at
),
f AS (
    SELECT v.*, max(loaded_at) OVER (PARTITION BY sku_id, week_start_date) AS newest,
           supplier_id IN (SELECT supplier_id FROM supplier_master) AS known_supplier,
           sku_id IN (SELECT sku_id FROM sku_master) AS known_sku
    FROM v
),
r AS (
    SELECT sku_id, week_start_date, loaded_at, n_rows, unnest([
        CASE WHEN n_rows > 1 THEN 'repeated' END,
        CASE WHEN loaded_at < newest THEN 'superseded' END,
        CASE WHEN expiry_date IS NOT NULL AND trim(expiry_date) <> ''
              AND (NOT regexp_full_match(trim(expiry_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   OR try_cast(trim(expiry_date) AS DATE) IS NULL) THEN 'bad_expiry' END,
        CASE WHEN qty_used IS NULL OR unit_cost IS NULL OR lead_time_days IS NULL THEN 'missing_measure' END,
        CASE WHEN ending_stock < 0 THEN 'negative_stock' END,
        CASE WHEN qty_used IS NOT NULL AND abs(beginning_stock + qty_received - qty_used - ending_stock) > 0.05
             THEN 'unbalanced' END,
        CASE WHEN NOT coalesce(known_supplier, false) THEN 'unknown_supplier' END,
        CASE WHEN NOT coalesce(known_sku, false) THEN 'unknown_sku' END
    ]) AS reason
    FROM f
)
SELECT sku_id, week_start_date, loaded_at, reason, n_rows FROM r WHERE reason IS NOT NULL
