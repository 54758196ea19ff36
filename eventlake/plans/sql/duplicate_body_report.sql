-- Bodies arriving under two or more message ids on one UTC day.
SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS arrival_date, body, count(DISTINCT message_id) AS n_messages, min(timezone('UTC', arrival_ts)) AS first_arrival
FROM queue_messages WHERE body IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT message_id) >= 2
