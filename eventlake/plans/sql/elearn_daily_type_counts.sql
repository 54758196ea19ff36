-- Events per day and type for elearn among the visible partitions.
SELECT application, timestamp_year, timestamp_month, timestamp_day, type, count(*) AS n_events
FROM event_history
WHERE application = 'elearn' AND timestamp_year BETWEEN 2024 AND 2099
  AND timestamp_month BETWEEN 1 AND 12 AND timestamp_day BETWEEN 1 AND 31
GROUP BY ALL
