SELECT max(week_start_date) AS last_date FROM stock_snapshots
