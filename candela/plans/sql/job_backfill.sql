-- Rows a backfill writes: target days decoded from their responses, failed days left out.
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
t AS (
  SELECT c.*, CASE WHEN NOT EXISTS (SELECT 1 FROM files f WHERE f.valid AND f.layer = 'raw' AND f.symbol = c.symbol
                    AND f.bar_interval = c.bar_interval AND f.day = c.day AND f.ext = c.file_type) THEN 'missing'
                   WHEN (SELECT s.size_bytes FROM s WHERE s.symbol = c.symbol AND s.bar_interval = c.bar_interval
                         AND s.day = c.day AND s.ext = c.file_type) < 51200 THEN 'undersized' END AS reason
  FROM cal c),
plan AS (
SELECT symbol, bar_interval, day, reason, (day - DATE '1970-01-01') * 86400000 AS start_ms,
  (day - DATE '1970-01-01') * 86400000 + 86400000 - 1 AS end_ms, CAST(1000 AS INTEGER) AS page_limit,
  CAST(86400 // (CAST(regexp_extract(bar_interval, '^([0-9]+)', 1) AS BIGINT)
       * CASE right(bar_interval, 1) WHEN 's' THEN 1 WHEN 'm' THEN 60 WHEN 'h' THEN 3600 ELSE 86400 END) AS BIGINT) AS expected,
  file_type
FROM t WHERE reason IS NOT NULL
),
resp AS (
  SELECT p.* REPLACE (upper(trim(p.symbol)) AS symbol) FROM history_pages p
  SEMI JOIN plan t ON t.symbol = upper(trim(p.symbol)) AND t.bar_interval = p.bar_interval AND t.day = p.day),
failed AS (
  SELECT DISTINCT symbol, bar_interval, day FROM (
    SELECT symbol, bar_interval, day, page_no, bool_or(coalesce(http_status = 200, false)) AS ok
    FROM resp GROUP BY ALL) WHERE NOT ok),
good AS (
  SELECT r.*, json_transform(r.body, '[["VARCHAR"]]') AS rows FROM resp r
  ANTI JOIN failed f USING (symbol, bar_interval, day) WHERE r.http_status = 200 AND r.body IS NOT NULL),
elems AS (SELECT symbol, bar_interval, day, page_no, fetched_at, rows[i] AS r, i AS position
      FROM good, range(1, len(rows) + 1) g(i)),
bars AS (
  SELECT CAST(r[1] AS BIGINT) AS open_time, CAST(r[2] AS DOUBLE) AS open, CAST(r[3] AS DOUBLE) AS high,
    CAST(r[4] AS DOUBLE) AS low, CAST(r[5] AS DOUBLE) AS close, CAST(r[6] AS DOUBLE) AS volume,
    CAST(r[7] AS BIGINT) AS close_time, CAST(r[8] AS DOUBLE) AS quote_volume, CAST(r[9] AS BIGINT) AS num_trades,
    CAST(r[10] AS DOUBLE) AS taker_buy_base, CAST(r[11] AS DOUBLE) AS taker_buy_quote, CAST(r[12] AS BIGINT) AS ignore,
    symbol, bar_interval, day, page_no, fetched_at, position
  FROM elems),
kept AS (
  SELECT * FROM bars WHERE open_time >= (day - DATE '1970-01-01') * 86400000
    AND open_time < (day - DATE '1970-01-01' + 1) * 86400000 AND close_time < 1743444000000)
SELECT open_time, open, high, low, close, volume, close_time, quote_volume, num_trades, taker_buy_base,
  taker_buy_quote, ignore, symbol, bar_interval, DATE '1970-01-01' + CAST(floor(open_time / 86400000) AS INTEGER) AS day
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, bar_interval, open_time
                                   ORDER BY fetched_at DESC, page_no DESC, position DESC) AS rn FROM kept)
WHERE rn = 1
