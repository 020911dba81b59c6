-- Simple moving averages of close over the last n rows, null unless all n are non-null.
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
SELECT symbol, bar_interval, open_time, close,
  CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS SMA_5,
  CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END AS SMA_10,
  CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS SMA_20,
  CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS SMA_50,
  CASE WHEN count(close) OVER w200 = 200 THEN avg(close) OVER w200 END AS SMA_200
FROM clean
WINDOW w5 AS (PARTITION BY symbol, bar_interval ORDER BY open_time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w10 AS (PARTITION BY symbol, bar_interval ORDER BY open_time ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY symbol, bar_interval ORDER BY open_time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY symbol, bar_interval ORDER BY open_time ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
       w200 AS (PARTITION BY symbol, bar_interval ORDER BY open_time ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
