WITH validated AS (
    SELECT DISTINCT movement_id, sku_id, warehouse_id, moved_at, movement_type, quantity, doc_ref, loaded_at,
           count(*) OVER (PARTITION BY movement_id) AS n_rows,
           CASE WHEN upper(trim(movement_type)) NOT IN ('ISSUE', 'RECEIPT') OR movement_type IS NULL THEN 'unknown_type'
                WHEN quantity IS NULL THEN 'missing_quantity'
                WHEN quantity <= 0 THEN 'non_positive_quantity'
                WHEN moved_at < TIMESTAMP '2025-01-06' OR moved_at >= TIMESTAMP '2027-01-04' THEN 'out_of_period'
           END AS reason
    FROM stock_movements
),
clean AS (
    SELECT movement_id, sku_id, warehouse_id, moved_at,
           CAST(date_trunc('week', CAST(moved_at AS DATE)) AS DATE) AS week_start_date,
           upper(trim(movement_type)) AS movement_type, quantity, doc_ref, loaded_at
    FROM validated WHERE reason IS NULL
),
weekly AS (
    SELECT sku_id, week_start_date,
           sum(CASE WHEN movement_type = 'ISSUE' THEN quantity ELSE 0 END) AS demand,
           sum(CASE WHEN movement_type = 'RECEIPT' THEN quantity ELSE 0 END) AS received,
           count(*) AS n_movements
    FROM clean GROUP BY sku_id, week_start_date
)
SELECT movement_id, sku_id, moved_at, movement_type, quantity, reason, n_rows FROM validated WHERE reason IS NOT NULL
