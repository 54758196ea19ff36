-- Accepted requests and distinct queued messages per UTC hour.
WITH t AS (SELECT nullif(request_id, '-') AS request_id, nullif(ip, '-') AS ip, nullif(identity_user, '-') AS identity_user, nullif(identity_caller, '-') AS identity_caller, timezone('UTC', try_strptime(request_time, '%d/%b/%Y:%H:%M:%S %z')) AS request_ts, nullif(http_method, '-') AS http_method, nullif(resource_path, '-') AS resource_path, CASE WHEN regexp_full_match(status, '[0-9]+') THEN TRY_CAST(status AS INTEGER) END AS status, nullif(protocol, '-') AS protocol, CASE WHEN regexp_full_match(response_length, '[0-9]+') THEN TRY_CAST(response_length AS BIGINT) END AS response_length, nullif(error_message, '-') AS error_message, nullif(error_message_string, '-') AS error_message_string, nullif(error_type, '-') AS error_type, nullif(error_cause, '-') AS error_cause, nullif(integration_error, '-') AS integration_error, CASE WHEN regexp_full_match(integration_status, '[0-9]+') THEN TRY_CAST(integration_status AS INTEGER) END AS integration_status FROM access_log),
a AS (SELECT date_trunc('hour', request_ts) AS hour_start, count(DISTINCT request_id) AS n_accepted
      FROM t WHERE http_method = 'POST' AND status = 200 AND request_ts IS NOT NULL GROUP BY ALL),
f AS (SELECT message_id, min(timezone('UTC', arrival_ts)) AS a FROM queue_messages GROUP BY message_id),
m AS (SELECT date_trunc('hour', a) AS hour_start, count(*) AS n_messages FROM f GROUP BY ALL)
SELECT coalesce(a.hour_start, m.hour_start) AS hour_start, coalesce(n_accepted, 0) AS n_accepted,
       coalesce(n_messages, 0) AS n_messages, coalesce(n_messages, 0) - coalesce(n_accepted, 0) AS n_diff
FROM a FULL OUTER JOIN m ON a.hour_start = m.hour_start
