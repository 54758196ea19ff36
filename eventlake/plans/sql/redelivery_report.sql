-- Rows, distinct rows, redeliveries and distinct messages per UTC arrival day.
WITH d AS (SELECT DISTINCT CAST(timezone('UTC', arrival_ts) AS DATE) AS arrival_date, message_id, arrival_ts, receive_count, body FROM queue_messages)
SELECT r.arrival_date, r.n_rows, d.n_distinct_rows, d.n_redeliveries, d.n_messages FROM
  (SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS arrival_date, count(*) AS n_rows FROM queue_messages GROUP BY ALL) r
  JOIN (SELECT arrival_date, count(*) AS n_distinct_rows, count(*) FILTER (WHERE receive_count > 1) AS n_redeliveries,
               count(DISTINCT message_id) AS n_messages FROM d GROUP BY arrival_date) d
  ON r.arrival_date = d.arrival_date
