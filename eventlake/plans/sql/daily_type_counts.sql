-- Rows per stored partition and canonical event type.
SELECT application, timestamp_year, timestamp_month, timestamp_day,
       CASE WHEN lower(type) = 'error' OR type = '0' THEN 'Error' WHEN lower(type) = 'trace' OR type = '1' THEN 'Trace' WHEN lower(type) = 'performance' OR type = '2' THEN 'Performance' END AS canonical_type,
       count(*) AS n_events
FROM event_history
GROUP BY ALL
