-- Share of each canonical type in each application's events.
WITH c AS (SELECT application, CASE WHEN lower(type) = 'error' OR type = '0' THEN 'Error' WHEN lower(type) = 'trace' OR type = '1' THEN 'Trace' WHEN lower(type) = 'performance' OR type = '2' THEN 'Performance' END AS canonical_type, count(*) AS n_events FROM event_history GROUP BY ALL)
SELECT application, canonical_type, n_events, n_events / sum(n_events) OVER (PARTITION BY application) AS share FROM c
