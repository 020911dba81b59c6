-- Stored rows with a day label from 2025-03-01 through 2025-03-07.
SELECT * FROM candles WHERE day BETWEEN DATE '2025-03-01' AND DATE '2025-03-07'
