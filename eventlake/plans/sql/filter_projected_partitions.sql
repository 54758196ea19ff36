-- Rows of the visible partitions.
SELECT application, timezone('UTC', "timestamp") AS "timestamp", type, timestamp_year, timestamp_month, timestamp_day
FROM event_history
WHERE application = 'elearn' AND timestamp_year BETWEEN 2024 AND 2099
  AND timestamp_month BETWEEN 1 AND 12 AND timestamp_day BETWEEN 1 AND 31
