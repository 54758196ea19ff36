-- The first delivery of each message id and its number of deliveries.
SELECT message_id, arrival_ts, receive_count, body, n_deliveries FROM (
  SELECT message_id, timezone('UTC', arrival_ts) AS arrival_ts, receive_count, body,
         count(*) OVER (PARTITION BY message_id) AS n_deliveries,
         row_number() OVER (PARTITION BY message_id ORDER BY receive_count, arrival_ts) AS rn
  FROM queue_messages) WHERE rn = 1
