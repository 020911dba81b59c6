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
