-- Bar number, previous open time and skipped bars per series.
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
, p AS (SELECT *, row_number() OVER w AS bar_no, lag(open_time) OVER w AS prev_open_time
        FROM clean WINDOW w AS (PARTITION BY symbol, bar_interval ORDER BY open_time))
SELECT symbol, bar_interval, open_time, bar_no, prev_open_time,
  CAST(floor((open_time - prev_open_time) / ((CASE WHEN trim(bar_interval) NOT LIKE '%M' AND regexp_full_match(lower(trim(bar_interval)), '[0-9]+[smhd]')
       AND TRY_CAST(regexp_extract(lower(trim(bar_interval)), '^([0-9]+)', 1) AS BIGINT) > 0
  THEN TRY_CAST(regexp_extract(lower(trim(bar_interval)), '^([0-9]+)', 1) AS BIGINT)
       * CASE right(lower(trim(bar_interval)), 1) WHEN 's' THEN 1 WHEN 'm' THEN 60 WHEN 'h' THEN 3600 ELSE 86400 END
  END) * 1000)) - 1 AS BIGINT) AS gap_bars
FROM p
