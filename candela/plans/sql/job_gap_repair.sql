-- Days that gained a bar from the history responses: the upserted rows, and the bars neither stream nor store had.
WITH stored AS (
  -- Touched days after the upsert: stream rows win, the latest arrival per bar.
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
    ANTI JOIN st s USING (symbol, bar_interval, open_time))
  SELECT * EXCLUDE (ingest_seq) FROM merged
), runs AS (
  -- Runs of grid times that the stream never delivered, inside each day of which it delivered any bar.
  WITH clean AS (
    SELECT DISTINCT symbol, bar_interval, day, open_time FROM (
      -- One typed candle per closed, complete frame.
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
      )
      SELECT * EXCLUDE (received_at) FROM sc
    )
  )
  , days AS (
    SELECT DISTINCT symbol, bar_interval, day, (CASE WHEN trim(bar_interval) NOT LIKE '%M' AND regexp_full_match(lower(trim(bar_interval)), '[0-9]+[smhd]')
         AND TRY_CAST(regexp_extract(lower(trim(bar_interval)), '^([0-9]+)', 1) AS BIGINT) > 0
    THEN TRY_CAST(regexp_extract(lower(trim(bar_interval)), '^([0-9]+)', 1) AS BIGINT)
         * CASE right(lower(trim(bar_interval)), 1) WHEN 's' THEN 1 WHEN 'm' THEN 60 WHEN 'h' THEN 3600 ELSE 86400 END
    END) * 1000 AS step,
           (day - DATE '1970-01-01') * 86400000 AS start FROM clean WHERE open_time IS NOT NULL),
  grid AS (
    SELECT symbol, bar_interval, day, step, start + k * step AS t
    FROM days, range(0, CAST(86400000 / step + 1 AS BIGINT)) g(k)
    WHERE step <= 86400000 AND start + k * step < start + 86400000
      AND start + k * step + step <= 1743444000000),
  miss AS (
    SELECT g.* FROM grid g ANTI JOIN clean c
    ON g.symbol = c.symbol AND g.bar_interval = c.bar_interval AND g.t = c.open_time),
  runs AS (
    SELECT *, (t - start_of_day) // step - row_number() OVER (PARTITION BY symbol, bar_interval, day ORDER BY t) AS grp
    FROM (SELECT *, (day - DATE '1970-01-01') * 86400000 AS start_of_day FROM miss))
  SELECT symbol, bar_interval, day, min(t) AS gap_start, max(t) AS gap_end, count(*) AS n_missing
  FROM runs GROUP BY symbol, bar_interval, day, grp
), history AS (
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
), asked AS (
  SELECT * REPLACE (upper(trim(symbol)) AS symbol) FROM history
), latest AS (
  SELECT * FROM asked QUALIFY row_number() OVER (PARTITION BY symbol, bar_interval, open_time ORDER BY page_id DESC) = 1
), grid AS (
  SELECT symbol, bar_interval, day, gap_start + k * ((gap_end - gap_start) // greatest(n_missing - 1, 1)) AS open_time
  FROM runs, range(0, n_missing) g(k)
), repaired AS (
  SELECT l.* EXCLUDE (page_id) FROM latest l SEMI JOIN grid g USING (symbol, bar_interval, open_time)
  ANTI JOIN stored s USING (symbol, bar_interval, open_time)
)
SELECT *, 'history' AS source FROM repaired
UNION ALL
SELECT *, 'kept' AS source FROM stored SEMI JOIN repaired USING (symbol, bar_interval, day)
