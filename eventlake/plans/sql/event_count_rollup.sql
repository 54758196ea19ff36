-- Event counts per application at day, month, year and overall level (UTC date of timestamp).
WITH d AS (
  SELECT application,
         CAST(year(timezone('UTC', "timestamp")) AS INTEGER) AS y,
         CAST(month(timezone('UTC', "timestamp")) AS INTEGER) AS m,
         CAST(day(timezone('UTC', "timestamp")) AS INTEGER) AS dd
  FROM event_history WHERE "timestamp" IS NOT NULL
)
SELECT application, 'day' AS level, y AS year, m AS month, dd AS day, count(*) AS n_events FROM d GROUP BY application, y, m, dd
UNION ALL
SELECT application, 'month', y, m, CAST(NULL AS INTEGER), count(*) FROM d GROUP BY application, y, m
UNION ALL
SELECT application, 'year', y, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), count(*) FROM d GROUP BY application, y
UNION ALL
SELECT application, 'all', CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), count(*) FROM d GROUP BY application
