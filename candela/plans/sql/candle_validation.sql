-- Stored rows breaking a bar rule, with the failing rule codes in order.
WITH s AS (SELECT *, CASE WHEN trim(bar_interval) NOT LIKE '%M' AND regexp_full_match(lower(trim(bar_interval)), '[0-9]+[smhd]')
       AND TRY_CAST(regexp_extract(lower(trim(bar_interval)), '^([0-9]+)', 1) AS BIGINT) > 0
  THEN TRY_CAST(regexp_extract(lower(trim(bar_interval)), '^([0-9]+)', 1) AS BIGINT)
       * CASE right(lower(trim(bar_interval)), 1) WHEN 's' THEN 1 WHEN 'm' THEN 60 WHEN 'h' THEN 3600 ELSE 86400 END
  END AS step FROM candles),
r AS (
  SELECT *, concat_ws(',',
    CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'null_price' END,
    CASE WHEN coalesce(high < low, false) OR coalesce(high < open, false) OR coalesce(high < close, false)
           OR coalesce(low > open, false) OR coalesce(low > close, false) THEN 'high_low' END,
    CASE WHEN coalesce(volume < 0, false) OR coalesce(quote_volume < 0, false) OR coalesce(num_trades < 0, false)
           OR coalesce(taker_buy_base < 0, false) OR coalesce(taker_buy_quote < 0, false) THEN 'negative' END,
    CASE WHEN coalesce(taker_buy_base > volume, false) THEN 'taker' END,
    CASE WHEN coalesce(close_time <> open_time + step * 1000 - 1, false) THEN 'close_time' END,
    CASE WHEN step IS NULL THEN 'bad_interval' END) AS reasons
  FROM s)
SELECT open_time, open, high, low, close, volume, close_time, quote_volume, num_trades, taker_buy_base,
  taker_buy_quote, ignore, symbol, bar_interval, day, reasons FROM r WHERE reasons <> ''
