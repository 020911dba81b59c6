-- Watched days that are incomplete or empty.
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
), daily AS (
  SELECT upper(trim(symbol)) AS symbol, bar_interval,
         DATE '1970-01-01' + CAST(floor(open_time / 86400000) AS INTEGER) AS day, count(*) AS n
  FROM candles GROUP BY ALL
), pd AS (
  SELECT c.symbol, c.bar_interval, c.day, coalesce(d.n, 0) AS n_rows,
    CAST(floor(86400 / (CASE WHEN trim(c.bar_interval) NOT LIKE '%M' AND regexp_full_match(lower(trim(c.bar_interval)), '[0-9]+[smhd]')
       AND TRY_CAST(regexp_extract(lower(trim(c.bar_interval)), '^([0-9]+)', 1) AS BIGINT) > 0
  THEN TRY_CAST(regexp_extract(lower(trim(c.bar_interval)), '^([0-9]+)', 1) AS BIGINT)
       * CASE right(lower(trim(c.bar_interval)), 1) WHEN 's' THEN 1 WHEN 'm' THEN 60 WHEN 'h' THEN 3600 ELSE 86400 END
  END)) AS BIGINT) AS expected
  FROM cal c LEFT JOIN daily d USING (symbol, bar_interval, day)
), pd2 AS (
  SELECT *, CASE WHEN n_rows = 0 THEN 0.0 WHEN expected > 0 THEN n_rows / expected END AS ratio,
    CASE WHEN n_rows = 0 THEN 'empty' WHEN expected > 0 AND n_rows / expected >= 0.99 THEN 'ok' ELSE 'incomplete' END AS status
  FROM pd
)
SELECT symbol, bar_interval, day, n_rows, expected, ratio, status FROM pd2 WHERE status <> 'ok'
