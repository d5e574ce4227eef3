SELECT 'snapshot_supplier' AS "check", CAST(supplier_id AS VARCHAR) AS key_value, count(*) AS n_rows
FROM stock_snapshots WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM supplier_master)
GROUP BY supplier_id
UNION ALL
SELECT 'master_supplier', CAST(supplier_id AS VARCHAR), count(*)
FROM sku_master WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM supplier_master)
GROUP BY supplier_id
UNION ALL
SELECT 'snapshot_sku', sku_id, count(*)
FROM stock_snapshots WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM sku_master)
GROUP BY sku_id
UNION ALL
SELECT 'movement_sku', sku_id, count(*)
FROM stock_movements WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM sku_master)
GROUP BY sku_id
