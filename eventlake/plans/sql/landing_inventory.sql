-- Every landing object with its UTF-8 byte size.
SELECT batch_key AS path, CAST(strlen(payload) AS BIGINT) AS length, timezone('UTC', last_modified) AS last_modified
FROM landing_files
