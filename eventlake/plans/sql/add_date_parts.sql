-- Every row with UTC date parts recomputed from its timestamp.
SELECT application, timezone('UTC', "timestamp") AS "timestamp", type,
       CAST(year(timezone('UTC', "timestamp")) AS INTEGER) AS timestamp_year, CAST(month(timezone('UTC', "timestamp")) AS INTEGER) AS timestamp_month,
       CAST(day(timezone('UTC', "timestamp")) AS INTEGER) AS timestamp_day
FROM event_history
