-- Rows, time bounds and misfiled rows per stored partition.
SELECT application, timestamp_year, timestamp_month, timestamp_day, count(*) AS n_rows,
       min(timezone('UTC', "timestamp")) AS min_ts, max(timezone('UTC', "timestamp")) AS max_ts,
       count(*) FILTER (WHERE "timestamp" IS NOT NULL AND (
           year(timezone('UTC', "timestamp")) IS DISTINCT FROM timestamp_year OR month(timezone('UTC', "timestamp")) IS DISTINCT FROM timestamp_month
           OR day(timezone('UTC', "timestamp")) IS DISTINCT FROM timestamp_day)) AS n_misfiled
FROM event_history
GROUP BY ALL
