-- Bars with a frame arriving over a day after close: final values and winner.
WITH f AS (
  SELECT ingest_seq, received_at, value,
    CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
  FROM kline_frames
), k AS (
  SELECT *, CASE WHEN is_obj THEN coalesce(json_type(value, '$.k') = 'OBJECT', false) ELSE false END AS has_k FROM f
), d AS (
  SELECT ingest_seq, received_at, value,
    TRY_CAST(json_extract_string(value, '$.k.t') AS BIGINT) AS open_time,
    TRY_CAST(json_extract_string(value, '$.k.o') AS DOUBLE) AS open,
    TRY_CAST(json_extract_string(value, '$.k.h') AS DOUBLE) AS high,
    TRY_CAST(json_extract_string(value, '$.k.l') AS DOUBLE) AS low,
    TRY_CAST(json_extract_string(value, '$.k.c') AS DOUBLE) AS close,
    TRY_CAST(json_extract_string(value, '$.k.v') AS DOUBLE) AS volume,
    TRY_CAST(json_extract_string(value, '$.k.T') AS BIGINT) AS close_time,
    TRY_CAST(json_extract_string(value, '$.k.q') AS DOUBLE) AS quote_volume,
    TRY_CAST(json_extract_string(value, '$.k.n') AS BIGINT) AS num_trades,
    TRY_CAST(json_extract_string(value, '$.k.V') AS DOUBLE) AS taker_buy_base,
    TRY_CAST(json_extract_string(value, '$.k.Q') AS DOUBLE) AS taker_buy_quote,
    TRY_CAST(json_extract_string(value, '$.k.B') AS BIGINT) AS ignore,
    upper(trim(json_extract_string(value, '$.k.s'))) AS symbol,
    json_extract_string(value, '$.s') AS raw_symbol,
    json_extract_string(value, '$.k.i') AS bar_interval,
    TRY_CAST(json_extract_string(value, '$.E') AS BIGINT) AS event_time,
    TRY_CAST(json_extract_string(value, '$.k.x') AS BOOLEAN) AS is_closed,
    json_extract_string(value, '$.k.x') = 'true' AS closed_true,
    json_extract_string(value, '$.k.s') IS NOT NULL AND json_extract_string(value, '$.k.i') IS NOT NULL
      AND TRY_CAST(json_extract_string(value, '$.k.t') AS BIGINT) IS NOT NULL AS complete
  FROM k WHERE has_k
), sc AS (
  SELECT open_time, open, high, low, close, volume, close_time, quote_volume, num_trades, taker_buy_base,
    taker_buy_quote, ignore, symbol, bar_interval,
    DATE '1970-01-01' + CAST(floor(open_time / 86400000) AS INTEGER) AS day, ingest_seq, received_at
  FROM d WHERE coalesce(closed_true, false) AND complete
),
c AS (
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
),
st AS (SELECT * EXCLUDE (received_at, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar_interval, open_time ORDER BY ingest_seq DESC) AS rn FROM sc)
  WHERE rn = 1),
touched AS (SELECT DISTINCT symbol, bar_interval, day FROM st),
merged AS (
  SELECT * FROM st
  UNION ALL
  SELECT c.*, CAST(NULL AS BIGINT) AS ingest_seq FROM clean c SEMI JOIN touched t USING (symbol, bar_interval, day)
  ANTI JOIN st s USING (symbol, bar_interval, open_time)),
late AS (SELECT DISTINCT symbol, bar_interval, open_time FROM sc
         WHERE epoch_ms(received_at) - (close_time + 1) > 86400000),
lateness AS (SELECT ingest_seq, epoch_ms(received_at) - (close_time + 1) > 86400000 AS is_late FROM sc)
SELECT m.symbol, m.bar_interval, m.open_time, m.day, m.open, m.high, m.low, m.close, m.volume, m.num_trades,
  m.ingest_seq AS won_seq, coalesce(l.is_late, false) AS winner_late
FROM merged m SEMI JOIN late USING (symbol, bar_interval, open_time)
LEFT JOIN lateness l ON l.ingest_seq = m.ingest_seq
