WITH dedup AS (
    SELECT * FROM stock_snapshots
    QUALIFY row_number() OVER (PARTITION BY sku_id, week_start_date ORDER BY loaded_at DESC) = 1
),
s AS (
    SELECT sku_id, week_start_date, supplier_id AS v FROM dedup WHERE supplier_id IS NOT NULL
),
c AS (
    SELECT sku_id, week_start_date, unit_cost AS v FROM dedup WHERE unit_cost IS NOT NULL
),
s2 AS (SELECT *, lag(v) OVER (PARTITION BY sku_id ORDER BY week_start_date) AS old FROM s),
c2 AS (SELECT *, lag(v) OVER (PARTITION BY sku_id ORDER BY week_start_date) AS old FROM c)
SELECT sku_id, 'supplier_id' AS attribute, week_start_date, CAST(old AS VARCHAR) AS old_value,
       CAST(v AS VARCHAR) AS new_value
FROM s2 WHERE old IS NOT NULL AND old <> v
UNION ALL
SELECT sku_id, 'unit_cost', week_start_date, printf('%.1f', old), printf('%.1f', v)
FROM c2 WHERE old IS NOT NULL AND old <> v
