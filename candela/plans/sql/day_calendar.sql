-- Every wanted day of every valid watchlist entry, as_of 2025-03-31.
WITH w AS (
  SELECT *, upper(trim(symbol)) AS nsym,
    CASE WHEN trim(bar_interval) NOT LIKE '%M' AND regexp_full_match(lower(trim(bar_interval)), '[0-9]+[smhd]')
          AND TRY_CAST(regexp_extract(lower(trim(bar_interval)), '^([0-9]+)', 1) AS BIGINT) > 0
      THEN CAST(TRY_CAST(regexp_extract(lower(trim(bar_interval)), '^([0-9]+)', 1) AS BIGINT) AS VARCHAR)
           || right(lower(trim(bar_interval)), 1) END AS nint
  FROM watchlist
), e AS (
  SELECT *, CASE WHEN nint IS NULL THEN 'bad_interval'
                 WHEN file_type IS NULL OR file_type NOT IN ('parquet', 'csv') THEN 'bad_file_type'
                 WHEN tz IS NOT NULL AND tz <> 'UTC' THEN 'bad_tz'
                 WHEN active = false THEN 'inactive' END AS early
  FROM w
), v AS (
  SELECT series_id, nsym AS symbol, nint AS bar_interval, since, until, file_type,
    coalesce(early, CASE WHEN EXISTS (SELECT 1 FROM e e2 WHERE e2.early IS NULL AND e2.nsym = e.nsym
                                       AND e2.nint = e.nint AND e2.series_id < e.series_id)
                         THEN 'duplicate' END) AS reason
  FROM e
), cal AS (
  SELECT symbol, bar_interval, CAST(d AS DATE) AS day, file_type
  FROM v, generate_series(since, coalesce(until, DATE '2025-03-31'), INTERVAL 1 DAY) g(d)
  WHERE reason IS NULL AND since <= coalesce(until, DATE '2025-03-31')
)
SELECT * FROM cal
