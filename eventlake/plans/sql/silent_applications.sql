-- Applications silent for more than 7 days before the latest non-future event time.
WITH ref AS (SELECT max("timestamp") AS as_of FROM event_history WHERE "timestamp" <= now()),
last AS (
  SELECT application, max("timestamp") AS last_ts FROM event_history, ref
  WHERE "timestamp" IS NOT NULL AND application IS NOT NULL AND "timestamp" <= ref.as_of
  GROUP BY application
)
SELECT application, timezone('UTC', last_ts) AS last_ts,
       CAST(floor((epoch_us(as_of) - epoch_us(last_ts)) / 86400000000) AS BIGINT) AS silent_days
FROM last, ref
WHERE epoch_us(as_of) - epoch_us(last_ts) > 7 * 86400000000
