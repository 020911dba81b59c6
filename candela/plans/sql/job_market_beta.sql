-- Hourly returns of each series against the plain mean of all series.
WITH clean AS (
  -- One row per bar: normalized key, UTC day, greatest version (nulls lowest).
  WITH c AS (
    SELECT upper(trim(symbol)) AS symbol, bar_interval, open_time, open, high, low, close, volume, close_time,
           quote_volume, num_trades, taker_buy_base, taker_buy_quote, ignore
    FROM candles
  ), ranked AS (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, bar_interval, open_time
      ORDER BY open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
               volume DESC NULLS LAST, close_time DESC NULLS LAST, quote_volume DESC NULLS LAST,
               num_trades DESC NULLS LAST, taker_buy_base DESC NULLS LAST, taker_buy_quote DESC NULLS LAST,
               ignore DESC NULLS LAST) AS rn
    FROM c
  ), clean AS (
    SELECT open_time, open, high, low, close, volume, close_time, quote_volume, num_trades, taker_buy_base,
           taker_buy_quote, ignore, symbol, bar_interval,
           DATE '1970-01-01' + CAST(floor(open_time / 86400000) AS INTEGER) AS day
    FROM ranked WHERE rn = 1
  )
  SELECT * FROM clean
), hourly AS (
  SELECT symbol, bar_interval, open_time // 3600000 AS hour, arg_max(close, open_time) AS price
  FROM clean
  WHERE close IS NOT NULL AND regexp_full_match(bar_interval, '[0-9]+[smh]')
    AND TRY_CAST(regexp_extract(bar_interval, '^[0-9]+') AS BIGINT)
        * CASE right(bar_interval, 1) WHEN 's' THEN 1 WHEN 'm' THEN 60 ELSE 3600 END <= 3600
  GROUP BY ALL
), returns AS (
  SELECT b.symbol, b.bar_interval, b.hour, b.price / a.price - 1 AS r
  FROM hourly a JOIN hourly b ON a.symbol = b.symbol AND a.bar_interval = b.bar_interval AND b.hour = a.hour + 1
  WHERE a.price <> 0
), market AS (SELECT hour, avg(r) AS m FROM returns GROUP BY hour)
SELECT symbol, bar_interval, count(*) AS n_hours, stddev_samp(r) AS volatility,
       CASE WHEN var_samp(m) <> 0 THEN covar_samp(r, m) / var_samp(m) END AS beta
FROM returns JOIN market USING (hour) GROUP BY symbol, bar_interval HAVING count(*) >= 2
