-- Stored application names that collide after trimming white space and lower-casing.
WITH v AS (
  SELECT application AS variant, count(*) AS n_rows,
         lower(regexp_replace(application, '^\s+|\s+$', '', 'g')) AS normalized
  FROM event_history WHERE application IS NOT NULL GROUP BY application
)
SELECT normalized, variant, n_rows, n_variants FROM (
  SELECT *, count(*) OVER (PARTITION BY normalized) AS n_variants FROM v
) WHERE n_variants >= 2
