-- Deliveries, distinct messages and body bytes per UTC hour of arrival.
SELECT date_trunc('hour', timezone('UTC', arrival_ts)) AS hour_start, count(*) AS n_deliveries, count(DISTINCT message_id) AS n_messages,
       CAST(sum(coalesce(strlen(body), 0)) AS BIGINT) AS n_body_bytes
FROM queue_messages GROUP BY ALL
