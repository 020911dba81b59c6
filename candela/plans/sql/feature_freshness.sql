-- Last raw and feature day per stored series, from the file listing.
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
)
SELECT symbol, bar_interval, max(day) FILTER (WHERE layer = 'raw') AS last_raw_day,
  max(day) FILTER (WHERE layer = 'features') AS last_feature_day,
  CAST(max(day) FILTER (WHERE layer = 'raw') - max(day) FILTER (WHERE layer = 'features') AS INTEGER) AS lag_days
FROM files WHERE valid GROUP BY ALL HAVING max(day) FILTER (WHERE layer = 'raw') IS NOT NULL
