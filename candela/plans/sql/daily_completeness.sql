-- Rows per series and UTC day against the bars a full day holds.
WITH d AS (
  SELECT upper(trim(symbol)) AS symbol, bar_interval,
         DATE '1970-01-01' + CAST(floor(open_time / 86400000) AS INTEGER) AS day, count(*) AS n_rows
  FROM candles GROUP BY ALL
), e AS (SELECT *, CAST(floor(86400 / (CASE WHEN trim(bar_interval) NOT LIKE '%M' AND regexp_full_match(lower(trim(bar_interval)), '[0-9]+[smhd]')
       AND TRY_CAST(regexp_extract(lower(trim(bar_interval)), '^([0-9]+)', 1) AS BIGINT) > 0
  THEN TRY_CAST(regexp_extract(lower(trim(bar_interval)), '^([0-9]+)', 1) AS BIGINT)
       * CASE right(lower(trim(bar_interval)), 1) WHEN 's' THEN 1 WHEN 'm' THEN 60 WHEN 'h' THEN 3600 ELSE 86400 END
  END)) AS BIGINT) AS expected FROM d)
SELECT symbol, bar_interval, day, n_rows, expected,
  CASE WHEN expected > 0 THEN n_rows / expected END AS ratio,
  CASE WHEN expected > 0 AND n_rows / expected >= 0.99 THEN 'ok' ELSE 'incomplete' END AS status
FROM e
