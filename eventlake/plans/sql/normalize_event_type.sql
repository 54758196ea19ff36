-- Each distinct stored type with its canonical type and row count.
SELECT type, CASE WHEN lower(type) = 'error' OR type = '0' THEN 'Error' WHEN lower(type) = 'trace' OR type = '1' THEN 'Trace' WHEN lower(type) = 'performance' OR type = '2' THEN 'Performance' END AS canonical_type, count(*) AS n_rows FROM event_history GROUP BY type
