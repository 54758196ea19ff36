-- Every row under the UTC day of its timestamp; the names written for missing applications are null.
SELECT CASE WHEN application NOT IN ('None', 'nan', '') THEN application END AS application,
       timezone('UTC', "timestamp") AS "timestamp", type,
       CAST(year("timestamp") AS INTEGER) AS timestamp_year,
       CAST(month("timestamp") AS INTEGER) AS timestamp_month,
       CAST(day("timestamp") AS INTEGER) AS timestamp_day
FROM event_history
