-- Relative directory of every stored partition, escaped as Spark names partition folders.
WITH p AS (SELECT DISTINCT application, timestamp_year, timestamp_month, timestamp_day FROM event_history)
SELECT application, timestamp_year, timestamp_month, timestamp_day,
       'application=' || CASE WHEN application IS NULL OR application = '' THEN '__HIVE_DEFAULT_PARTITION__'
            ELSE array_to_string(list_transform(string_split(application, ''),
                   lambda c: CASE WHEN regexp_full_match(c, '["%''*/:=?\\{\[\]^#\x00-\x1F\x7F]') THEN '%' || upper(hex(c)) ELSE c END), '') END
       || '/timestamp_year=' || coalesce(CAST(timestamp_year AS VARCHAR), '__HIVE_DEFAULT_PARTITION__')
       || '/timestamp_month=' || coalesce(CAST(timestamp_month AS VARCHAR), '__HIVE_DEFAULT_PARTITION__')
       || '/timestamp_day=' || coalesce(CAST(timestamp_day AS VARCHAR), '__HIVE_DEFAULT_PARTITION__') AS partition_dir
FROM p
