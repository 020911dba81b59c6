-- Interval strings parsed into a fixed step in seconds.
WITH r AS (SELECT DISTINCT bar_interval AS raw FROM watchlist),
p AS (
  SELECT raw, trim(raw) NOT LIKE '%M' AND regexp_full_match(lower(trim(raw)), '[0-9]+[smhd]')
         AND coalesce(TRY_CAST(regexp_extract(lower(trim(raw)), '^([0-9]+)', 1) AS BIGINT) > 0, false) AS ok,
    TRY_CAST(regexp_extract(lower(trim(raw)), '^([0-9]+)', 1) AS BIGINT) AS num, right(lower(trim(raw)), 1) AS unit
  FROM r)
SELECT raw, CASE WHEN ok THEN CAST(num AS VARCHAR) || unit END AS interval,
  CASE WHEN ok THEN num * CASE unit WHEN 's' THEN 1 WHEN 'm' THEN 60 WHEN 'h' THEN 3600 ELSE 86400 END END AS step_sec,
  coalesce(ok, false) AS accepted
FROM p
