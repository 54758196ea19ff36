-- The typed request table for the 30 days before the latest request time.
WITH t AS (SELECT nullif(request_id, '-') AS request_id, nullif(ip, '-') AS ip, nullif(identity_user, '-') AS identity_user, nullif(identity_caller, '-') AS identity_caller, timezone('UTC', try_strptime(request_time, '%d/%b/%Y:%H:%M:%S %z')) AS request_ts, nullif(http_method, '-') AS http_method, nullif(resource_path, '-') AS resource_path, CASE WHEN regexp_full_match(status, '[0-9]+') THEN TRY_CAST(status AS INTEGER) END AS status, nullif(protocol, '-') AS protocol, CASE WHEN regexp_full_match(response_length, '[0-9]+') THEN TRY_CAST(response_length AS BIGINT) END AS response_length, nullif(error_message, '-') AS error_message, nullif(error_message_string, '-') AS error_message_string, nullif(error_type, '-') AS error_type, nullif(error_cause, '-') AS error_cause, nullif(integration_error, '-') AS integration_error, CASE WHEN regexp_full_match(integration_status, '[0-9]+') THEN TRY_CAST(integration_status AS INTEGER) END AS integration_status FROM access_log)
SELECT request_id, ip, request_ts, CAST(request_ts AS DATE) AS request_date, http_method, resource_path, status,
       protocol, response_length, error_message, error_type, integration_status
FROM t WHERE request_ts IS NOT NULL AND request_ts >= (SELECT max(request_ts) FROM t) - INTERVAL 30 DAY
