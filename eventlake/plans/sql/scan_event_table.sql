-- Every stored row.
SELECT application, timezone('UTC', "timestamp") AS "timestamp", type, timestamp_year, timestamp_month, timestamp_day FROM event_history
