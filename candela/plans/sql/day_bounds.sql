-- Per stored day label: year, UTC bounds, neighbours, rows.
SELECT day, CAST(year(day) AS INTEGER) AS year, (day - DATE '1970-01-01') * 86400000 AS start_ms,
  (day - DATE '1970-01-01' + 1) * 86400000 AS end_ms, CAST(day - 1 AS DATE) AS prev_day,
  CAST(day + 1 AS DATE) AS next_day, count(*) AS n_rows
FROM candles GROUP BY day
