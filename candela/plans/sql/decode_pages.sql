-- Every element of every HTTP-200 history page body, typed, with its position.
WITH p AS (
  SELECT page_id, symbol, bar_interval, day, json_transform(body, '[["VARCHAR"]]') AS rows
  FROM history_pages WHERE http_status = 200
), e AS (
  SELECT page_id, symbol, bar_interval, day, rows[i] AS r, CAST(i - 1 AS INTEGER) AS position
  FROM p, range(1, len(rows) + 1) g(i)
)
SELECT page_id, position, CAST(r[1] AS BIGINT) AS open_time, CAST(r[2] AS DOUBLE) AS open,
  CAST(r[3] AS DOUBLE) AS high, CAST(r[4] AS DOUBLE) AS low, CAST(r[5] AS DOUBLE) AS close,
  CAST(r[6] AS DOUBLE) AS volume, CAST(r[7] AS BIGINT) AS close_time, CAST(r[8] AS DOUBLE) AS quote_volume,
  CAST(r[9] AS BIGINT) AS num_trades, CAST(r[10] AS DOUBLE) AS taker_buy_base, CAST(r[11] AS DOUBLE) AS taker_buy_quote,
  CAST(r[12] AS BIGINT) AS ignore, symbol, bar_interval, day
FROM e
