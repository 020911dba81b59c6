-- Runs of missing grid times inside each day with data, by brute force over the grid.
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
, days AS (
  SELECT DISTINCT symbol, bar_interval, day, (CASE WHEN trim(bar_interval) NOT LIKE '%M' AND regexp_full_match(lower(trim(bar_interval)), '[0-9]+[smhd]')
       AND TRY_CAST(regexp_extract(lower(trim(bar_interval)), '^([0-9]+)', 1) AS BIGINT) > 0
  THEN TRY_CAST(regexp_extract(lower(trim(bar_interval)), '^([0-9]+)', 1) AS BIGINT)
       * CASE right(lower(trim(bar_interval)), 1) WHEN 's' THEN 1 WHEN 'm' THEN 60 WHEN 'h' THEN 3600 ELSE 86400 END
  END) * 1000 AS step,
         (day - DATE '1970-01-01') * 86400000 AS start FROM clean),
grid AS (
  SELECT symbol, bar_interval, day, step, start + k * step AS t
  FROM days, range(0, CAST(86400000 / step + 1 AS BIGINT)) g(k)
  WHERE step IS NOT NULL AND start + k * step < start + 86400000
    AND start + k * step + step <= 1743444000000),
miss AS (
  SELECT g.* FROM grid g ANTI JOIN clean c
  ON g.symbol = c.symbol AND g.bar_interval = c.bar_interval AND g.t = c.open_time),
runs AS (
  SELECT *, (t - start_of_day) // step - row_number() OVER (PARTITION BY symbol, bar_interval, day ORDER BY t) AS grp
  FROM (SELECT *, (day - DATE '1970-01-01') * 86400000 AS start_of_day FROM miss))
SELECT symbol, bar_interval, day, min(t) AS gap_start, max(t) AS gap_end, count(*) AS n_missing
FROM runs GROUP BY symbol, bar_interval, day, grp
