-- Complete resampled hours that differ from the stored hourly bar of the same symbol.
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
, f AS (SELECT *, CASE WHEN trim(bar_interval) NOT LIKE '%M' AND regexp_full_match(lower(trim(bar_interval)), '[0-9]+[smhd]')
       AND TRY_CAST(regexp_extract(lower(trim(bar_interval)), '^([0-9]+)', 1) AS BIGINT) > 0
  THEN TRY_CAST(regexp_extract(lower(trim(bar_interval)), '^([0-9]+)', 1) AS BIGINT)
       * CASE right(lower(trim(bar_interval)), 1) WHEN 's' THEN 1 WHEN 'm' THEN 60 WHEN 'h' THEN 3600 ELSE 86400 END
  END AS step, open_time - open_time % 3600000 AS bucket FROM clean),
r AS (
SELECT symbol, bar_interval AS source_interval, bucket AS open_time, arg_min_null(open, open_time) AS open,
  max(high) AS high, min(low) AS low, arg_max_null(close, open_time) AS close,
  CAST(sum(CAST(volume AS DECIMAL(38, 12))) AS DOUBLE) AS volume, bucket + 3599999 AS close_time,
  CAST(sum(CAST(quote_volume AS DECIMAL(38, 12))) AS DOUBLE) AS quote_volume,
  CAST(sum(num_trades) AS BIGINT) AS num_trades,
  CAST(sum(CAST(taker_buy_base AS DECIMAL(38, 12))) AS DOUBLE) AS taker_buy_base,
  CAST(sum(CAST(taker_buy_quote AS DECIMAL(38, 12))) AS DOUBLE) AS taker_buy_quote,
  CAST(0 AS BIGINT) AS ignore, '1h' AS bar_interval,
  DATE '1970-01-01' + CAST(floor(bucket / 86400000) AS INTEGER) AS day, count(*) AS n_bars,
  count(*) * step = 3600 AS complete
FROM f WHERE step < 3600 GROUP BY symbol, bar_interval, bucket, step
)
SELECT r.symbol, r.source_interval, r.open_time, r.close AS resampled_close, s.close AS stored_close,
  r.volume AS resampled_volume, s.volume AS stored_volume,
  concat_ws(',', CASE WHEN r.open IS DISTINCT FROM s.open THEN 'open' END,
    CASE WHEN r.high IS DISTINCT FROM s.high THEN 'high' END, CASE WHEN r.low IS DISTINCT FROM s.low THEN 'low' END,
    CASE WHEN r.close IS DISTINCT FROM s.close THEN 'close' END,
    CASE WHEN r.volume IS DISTINCT FROM s.volume THEN 'volume' END,
    CASE WHEN r.num_trades IS DISTINCT FROM s.num_trades THEN 'num_trades' END) AS fields
FROM r JOIN clean s ON s.symbol = r.symbol AND s.open_time = r.open_time AND s.bar_interval = '1h'
WHERE r.complete AND fields <> ''
