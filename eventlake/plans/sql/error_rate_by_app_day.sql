-- Daily events, errors and error share per application.
SELECT application, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date,
       count(*) AS n_events,
       count(*) FILTER (WHERE (CASE WHEN lower(type) = 'error' OR type = '0' THEN 'Error' WHEN lower(type) = 'trace' OR type = '1' THEN 'Trace' WHEN lower(type) = 'performance' OR type = '2' THEN 'Performance' END) = 'Error') AS n_errors,
       (count(*) FILTER (WHERE (CASE WHEN lower(type) = 'error' OR type = '0' THEN 'Error' WHEN lower(type) = 'trace' OR type = '1' THEN 'Trace' WHEN lower(type) = 'performance' OR type = '2' THEN 'Performance' END) = 'Error')) / count(*) AS error_rate
FROM event_history WHERE "timestamp" IS NOT NULL
GROUP BY ALL
