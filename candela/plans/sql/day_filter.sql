-- Rows whose open_time lies inside their own day label.
SELECT * FROM candles
WHERE open_time >= (day - DATE '1970-01-01') * 86400000 AND open_time < (day - DATE '1970-01-01' + 1) * 86400000
