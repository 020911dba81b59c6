-- Page bars inside their requested day, one per bar, the latest response winning.
WITH p AS (
  SELECT page_id, symbol, bar_interval, day, page_no, fetched_at, json_transform(body, '[["VARCHAR"]]') AS rows
  FROM history_pages WHERE http_status = 200
), e AS (
  SELECT page_id, symbol, bar_interval, day, page_no, fetched_at, rows[i] AS r, i AS position
  FROM p, range(1, len(rows) + 1) g(i)
), t AS (
  SELECT CAST(r[1] AS BIGINT) AS open_time, CAST(r[2] AS DOUBLE) AS open, CAST(r[3] AS DOUBLE) AS high,
    CAST(r[4] AS DOUBLE) AS low, CAST(r[5] AS DOUBLE) AS close, CAST(r[6] AS DOUBLE) AS volume,
    CAST(r[7] AS BIGINT) AS close_time, CAST(r[8] AS DOUBLE) AS quote_volume, CAST(r[9] AS BIGINT) AS num_trades,
    CAST(r[10] AS DOUBLE) AS taker_buy_base, CAST(r[11] AS DOUBLE) AS taker_buy_quote, CAST(r[12] AS BIGINT) AS ignore,
    symbol, bar_interval, day, page_id, page_no, fetched_at, position
  FROM e
), inday AS (
  SELECT * FROM t WHERE open_time >= (day - DATE '1970-01-01') * 86400000
    AND open_time < (day - DATE '1970-01-01' + 1) * 86400000
)
SELECT * EXCLUDE (page_no, fetched_at, position, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar_interval, open_time
                               ORDER BY fetched_at DESC, page_no DESC, position DESC) AS rn FROM inday)
WHERE rn = 1
