-- The 20 busiest UTC minutes by distinct requests.
WITH t AS (SELECT nullif(request_id, '-') AS request_id, nullif(ip, '-') AS ip, nullif(identity_user, '-') AS identity_user, nullif(identity_caller, '-') AS identity_caller, timezone('UTC', try_strptime(request_time, '%d/%b/%Y:%H:%M:%S %z')) AS request_ts, nullif(http_method, '-') AS http_method, nullif(resource_path, '-') AS resource_path, CASE WHEN regexp_full_match(status, '[0-9]+') THEN TRY_CAST(status AS INTEGER) END AS status, nullif(protocol, '-') AS protocol, CASE WHEN regexp_full_match(response_length, '[0-9]+') THEN TRY_CAST(response_length AS BIGINT) END AS response_length, nullif(error_message, '-') AS error_message, nullif(error_message_string, '-') AS error_message_string, nullif(error_type, '-') AS error_type, nullif(error_cause, '-') AS error_cause, nullif(integration_error, '-') AS integration_error, CASE WHEN regexp_full_match(integration_status, '[0-9]+') THEN TRY_CAST(integration_status AS INTEGER) END AS integration_status FROM access_log),
m AS (SELECT date_trunc('minute', request_ts) AS minute_start, count(DISTINCT request_id) AS n_requests,
             count(DISTINCT CASE WHEN status = 429 THEN request_id END) AS n_throttled
      FROM t WHERE request_ts IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY n_requests DESC, minute_start ASC) AS INTEGER) AS rank FROM m)
SELECT rank, minute_start, n_requests, n_throttled FROM r WHERE rank <= 20
