-- Rows filed under a day other than the UTC date of open_time.
SELECT *, DATE '1970-01-01' + CAST(floor(open_time / 86400000) AS INTEGER) AS true_day FROM candles
WHERE day <> DATE '1970-01-01' + CAST(floor(open_time / 86400000) AS INTEGER)
