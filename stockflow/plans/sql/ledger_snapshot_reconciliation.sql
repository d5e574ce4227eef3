WITH dedup AS (
    SELECT * FROM stock_snapshots
    QUALIFY row_number() OVER (PARTITION BY sku_id, week_start_date ORDER BY loaded_at DESC) = 1
),
validated AS (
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
),
grid AS (
    SELECT m.sku_id, m.opening_stock, CAST(w.week AS DATE) AS week_start_date,
           row_number() OVER (PARTITION BY m.sku_id ORDER BY w.week) AS t
    FROM sku_master m, (SELECT unnest(generate_series(DATE '2025-01-06', DATE '2026-12-28', INTERVAL 7 DAY)) AS week) w
),
flows AS (
    SELECT g.sku_id, g.week_start_date, g.t, g.opening_stock,
           coalesce(w.demand, 0) AS demand, coalesce(w.received, 0) AS received
    FROM grid g LEFT JOIN weekly w ON g.sku_id = w.sku_id AND g.week_start_date = w.week_start_date
),
rec AS (
    WITH RECURSIVE r(sku_id, t, week_start_date, beginning_stock, qty_received, demand, ending_stock) AS (
        SELECT sku_id, t, week_start_date, opening_stock, received, demand,
               greatest(opening_stock + received - demand, 0)
        FROM flows WHERE t = 1
        UNION ALL
        SELECT f.sku_id, f.t, f.week_start_date, r.ending_stock, f.received, f.demand,
               greatest(r.ending_stock + f.received - f.demand, 0)
        FROM r JOIN flows f ON f.sku_id = r.sku_id AND f.t = r.t + 1
    )
    SELECT * FROM r
),
ledger AS (
    SELECT sku_id, week_start_date, beginning_stock, qty_received, demand,
           least(demand, beginning_stock + qty_received) AS qty_used,
           ending_stock,
           demand - least(demand, beginning_stock + qty_received) AS lost_demand
    FROM rec
)
SELECT d.sku_id, d.week_start_date, d.ending_stock AS snapshot_ending_stock, l.ending_stock AS ledger_ending_stock,
       d.ending_stock - l.ending_stock AS difference
FROM dedup d LEFT JOIN ledger l ON d.sku_id = l.sku_id AND d.week_start_date = l.week_start_date
WHERE l.sku_id IS NULL OR d.ending_stock IS NULL OR abs(d.ending_stock - l.ending_stock) > 0.05
