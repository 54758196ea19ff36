-- The stored table's rows; an empty application reads back as null from its folder name.
SELECT nullif(application, '') AS application, timezone('UTC', "timestamp") AS "timestamp", type, timestamp_year, timestamp_month, timestamp_day
FROM event_history
