-- Events and active days per application and UTC hour of day.
SELECT application, CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour, count(*) AS n_events,
       count(DISTINCT CAST(timezone('UTC', "timestamp") AS DATE)) AS n_days
FROM event_history WHERE "timestamp" IS NOT NULL
GROUP BY ALL
