-- Stored rows per first reason the projected view hides them.
SELECT CASE
         WHEN application IS NULL OR timestamp_year IS NULL OR timestamp_month IS NULL OR timestamp_day IS NULL THEN 'null_part'
         WHEN application <> 'elearn' THEN 'application'
         WHEN timestamp_year NOT BETWEEN 2024 AND 2099 THEN 'year'
         WHEN timestamp_month NOT BETWEEN 1 AND 12 OR timestamp_day NOT BETWEEN 1 AND 31 THEN 'month_day'
         ELSE 'visible' END AS reason,
       count(*) AS n_rows
FROM event_history
GROUP BY ALL
