-- Bar keys stored more than once, with distinct versions and day labels.
SELECT upper(trim(symbol)) AS symbol, bar_interval, open_time, count(*) AS n_rows,
  count(DISTINCT {'o': open, 'h': high, 'l': low, 'c': close, 'v': volume, 'ct': close_time, 'q': quote_volume,
                  'n': num_trades, 'tb': taker_buy_base, 'tq': taker_buy_quote, 'i': ignore, 't': open_time}) AS n_versions,
  count(DISTINCT {'o': open, 'h': high, 'l': low, 'c': close, 'v': volume, 'ct': close_time, 'q': quote_volume,
                  'n': num_trades, 'tb': taker_buy_base, 'tq': taker_buy_quote, 'i': ignore, 't': open_time}) > 1 AS conflicting,
  array_to_string(list_sort(list(DISTINCT strftime(day, '%Y-%m-%d'))), ',') AS days
FROM candles GROUP BY 1, 2, 3 HAVING count(*) > 1
