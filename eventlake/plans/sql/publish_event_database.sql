-- Rows of every stored partition, and how many of them the projected view shows.
SELECT nullif(application, '') AS application, timestamp_year, timestamp_month, timestamp_day, count(*) AS n_rows,
       count(*) FILTER (
         WHERE application = 'elearn' AND timestamp_year BETWEEN 2024 AND 2099
           AND timestamp_month BETWEEN 1 AND 12 AND timestamp_day BETWEEN 1 AND 31
       ) AS n_visible
FROM event_history
GROUP BY ALL
