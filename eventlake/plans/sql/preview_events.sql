-- The first ten rows ordered by every column, nulls first.
SELECT application, timezone('UTC', "timestamp") AS "timestamp", type, timestamp_year, timestamp_month, timestamp_day
FROM event_history
ORDER BY application ASC NULLS FIRST, "timestamp" ASC NULLS FIRST, type ASC NULLS FIRST,
         timestamp_year ASC NULLS FIRST, timestamp_month ASC NULLS FIRST, timestamp_day ASC NULLS FIRST
LIMIT 10
