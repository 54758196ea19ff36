-- First and last event time, active days and events per application.
SELECT application, min(timezone('UTC', "timestamp")) AS first_ts, max(timezone('UTC', "timestamp")) AS last_ts,
       count(DISTINCT CAST(timezone('UTC', "timestamp") AS DATE)) AS n_active_days, count(*) AS n_events
FROM event_history WHERE "timestamp" IS NOT NULL
GROUP BY application
