-- Per series and reason: days still to fetch or rebuild.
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
), names AS (
  SELECT path, size_bytes,
    regexp_matches(path, '^(raw|features)/([^/]+)/([0-9]{4})/([^/_]+)_([0-9]{8})(_([0-9]{2}))?\.(parquet|csv)$') AS m,
    regexp_extract(path, '^(raw|features)/([^/]+)/([0-9]{4})/([^/_]+)_([0-9]{8})(_([0-9]{2}))?\.(parquet|csv)$',
                   ['layer', 'iv', 'yyyy', 'sym', 'ymd', 'hh_', 'hh', 'ext']) AS g
  FROM stored_files
), parsed AS (
  SELECT path, size_bytes, g, CAST(try_strptime(g.ymd, '%Y%m%d') AS DATE) AS d FROM names
), pn AS (
  SELECT path,
    coalesce(d IS NOT NULL AND strftime(d, '%Y%m%d') = g.ymd AND year(d) = TRY_CAST(g.yyyy AS INTEGER)
             AND (g.hh = '' OR TRY_CAST(g.hh AS INTEGER) BETWEEN 0 AND 23), false) AS valid,
    g, d, size_bytes
  FROM parsed
), files AS (
  SELECT path, valid, CASE WHEN valid THEN g.layer END AS layer, CASE WHEN valid THEN g.iv END AS bar_interval,
    CASE WHEN valid THEN upper(g.sym) END AS symbol, CASE WHEN valid THEN d END AS day,
    CASE WHEN valid AND g.hh <> '' THEN TRY_CAST(g.hh AS INTEGER) END AS hour,
    CASE WHEN valid THEN g.ext END AS ext, size_bytes
  FROM pn
), inv AS (
  SELECT layer, symbol, bar_interval, day, count(*) AS n_files, sum(size_bytes) AS size_bytes,
    array_to_string(list_sort(list(DISTINCT ext)), ',') AS formats
  FROM files WHERE valid GROUP BY ALL
), s AS (
  SELECT symbol, bar_interval, day, ext, sum(size_bytes) AS size_bytes FROM files
  WHERE valid AND layer = 'raw' GROUP BY ALL),
missing_raw AS (
  SELECT symbol, bar_interval, day FROM cal c
  WHERE NOT EXISTS (SELECT 1 FROM files f WHERE f.valid AND f.layer = 'raw' AND f.symbol = c.symbol
                    AND f.bar_interval = c.bar_interval AND f.day = c.day AND f.ext = c.file_type)),
undersized AS (
  SELECT c.symbol, c.bar_interval, c.day FROM cal c JOIN s ON s.symbol = c.symbol AND s.bar_interval = c.bar_interval
    AND s.day = c.day AND s.ext = c.file_type WHERE s.size_bytes < 51200),
rawp AS (SELECT * FROM inv WHERE layer = 'raw' AND list_contains(string_split(formats, ','), 'parquet')),
feat AS (SELECT * FROM inv WHERE layer = 'features'),
missing_feat AS (SELECT r.symbol, r.bar_interval, r.day FROM rawp r ANTI JOIN feat f USING (symbol, bar_interval, day)),
stale AS (SELECT r.symbol, r.bar_interval, r.day FROM rawp r JOIN feat f USING (symbol, bar_interval, day)
          WHERE f.size_bytes < 0.5 * r.size_bytes),
u AS (
  SELECT *, 'missing_raw' AS reason FROM missing_raw UNION ALL SELECT *, 'undersized_raw' FROM undersized
  UNION ALL SELECT *, 'missing_feature' FROM missing_feat UNION ALL SELECT *, 'stale_feature' FROM stale)
SELECT symbol, bar_interval, reason, count(*) AS n_days, min(day) AS first_day, max(day) AS last_day
FROM u GROUP BY ALL
