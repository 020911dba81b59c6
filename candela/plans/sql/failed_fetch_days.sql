-- Days with a request that failed at least five attempts without HTTP 200.
WITH r AS (
  SELECT upper(trim(symbol)) AS symbol, bar_interval, day, page_no, count(*) AS attempts,
    bool_or(coalesce(http_status = 200, false)) AS ok,
    arg_max_null(http_status, attempt) AS last_status, arg_max_null(fetched_at, attempt) AS last_fetched_at
  FROM history_pages GROUP BY ALL
), f AS (SELECT * FROM r WHERE NOT ok AND attempts >= 5)
SELECT symbol, bar_interval, day, page_no AS first_failed_page, attempts, last_status, last_fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar_interval, day ORDER BY page_no) AS rn FROM f)
WHERE rn = 1
