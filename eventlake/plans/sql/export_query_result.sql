-- The saved question's result as text, as read back from the CSV export.
SELECT application, CAST(timestamp_year AS VARCHAR) AS timestamp_year, CAST(timestamp_month AS VARCHAR) AS timestamp_month,
       CAST(timestamp_day AS VARCHAR) AS timestamp_day, type, CAST(count(*) AS VARCHAR) AS n_events
FROM event_history
WHERE application = 'elearn' AND timestamp_year BETWEEN 2024 AND 2099
  AND timestamp_month BETWEEN 1 AND 12 AND timestamp_day BETWEEN 1 AND 31
GROUP BY application, timestamp_year, timestamp_month, timestamp_day, type
