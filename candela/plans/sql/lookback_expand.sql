-- Warm-up days read by each feature target, with their stored row counts.
WITH names AS (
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
),
rawp AS (SELECT * FROM inv WHERE layer = 'raw' AND list_contains(string_split(formats, ','), 'parquet')),
feat AS (SELECT * FROM inv WHERE layer = 'features'),
targets AS (
  SELECT r.symbol, r.bar_interval, r.day FROM rawp r ANTI JOIN feat f USING (symbol, bar_interval, day)
  UNION
  SELECT r.symbol, r.bar_interval, r.day FROM rawp r JOIN feat f USING (symbol, bar_interval, day)
  WHERE f.size_bytes < 0.5 * r.size_bytes),
tn AS (
  SELECT *, CAST(200 // (86400 // (CASE WHEN trim(bar_interval) NOT LIKE '%M' AND regexp_full_match(lower(trim(bar_interval)), '[0-9]+[smhd]')
       AND TRY_CAST(regexp_extract(lower(trim(bar_interval)), '^([0-9]+)', 1) AS BIGINT) > 0
  THEN TRY_CAST(regexp_extract(lower(trim(bar_interval)), '^([0-9]+)', 1) AS BIGINT)
       * CASE right(lower(trim(bar_interval)), 1) WHEN 's' THEN 1 WHEN 'm' THEN 60 WHEN 'h' THEN 3600 ELSE 86400 END
  END)) + 1 AS INTEGER) AS lookback_days FROM targets),
counts AS (
  SELECT upper(trim(symbol)) AS symbol, bar_interval,
         DATE '1970-01-01' + CAST(floor(open_time / 86400000) AS INTEGER) AS read_day, count(*) AS n_rows
  FROM candles GROUP BY ALL)
SELECT t.symbol, t.bar_interval, t.day AS target_day, c.read_day, t.lookback_days, c.n_rows
FROM tn t JOIN counts c ON c.symbol = t.symbol AND c.bar_interval = t.bar_interval
  AND c.read_day BETWEEN t.day - t.lookback_days AND t.day
