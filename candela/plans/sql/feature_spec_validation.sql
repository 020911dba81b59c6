-- Feature configuration rows checked in order, with the columns each valid row adds.
WITH s AS (
  SELECT *,
    CASE WHEN feature IS NULL OR feature NOT IN ('ma', 'momentum', 'macd', 'dmi') THEN 'unknown_feature'
         WHEN feature = 'ma' AND (ma_type IS NULL OR ma_type NOT IN ('simple', 'exponential')) THEN 'bad_type'
         WHEN feature IN ('ma', 'momentum', 'dmi')
              AND (win IS NULL OR NOT regexp_full_match(win, '[0-9]+') OR TRY_CAST(win AS BIGINT) = 0) THEN 'bad_window'
         WHEN feature = 'macd' AND (s_win IS NULL OR NOT regexp_full_match(s_win, '[0-9]+') OR TRY_CAST(s_win AS BIGINT) = 0
              OR l_win IS NULL OR NOT regexp_full_match(l_win, '[0-9]+') OR TRY_CAST(l_win AS BIGINT) = 0) THEN 'bad_window'
         WHEN feature IN ('ma', 'momentum', 'macd') AND (cal_col IS NULL OR cal_col NOT IN
              ('open_time', 'open', 'high', 'low', 'close', 'volume', 'close_time', 'quote_volume', 'num_trades',
               'taker_buy_base', 'taker_buy_quote', 'ignore')) THEN 'missing_column'
    END AS reason
  FROM feature_specs)
SELECT spec_id, spec_set, position, reason IS NULL AS valid, reason,
  CASE WHEN reason IS NULL THEN
    CASE feature WHEN 'ma' THEN (CASE WHEN ma_type = 'simple' THEN 'SMA_' ELSE 'EMA_' END) || win
                 WHEN 'momentum' THEN 'MMT_' || win
                 WHEN 'macd' THEN 'MACD_' || s_win || l_win || ',ema9_MACD_' || s_win || l_win
                 ELSE 'plus_DM,minus_DM,ADX' END END AS output_names
FROM s
