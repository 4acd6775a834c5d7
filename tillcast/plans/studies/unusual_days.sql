-- Days more than four median absolute deviations from the median of their store and class.
-- uses: daily_bills
SELECT store_id, day, is_workday, headers, median_headers,
       median(abs(headers - median_headers)) OVER class AS spread,
       count(*) OVER class >= 5 AND spread > 0 AND abs(headers - median_headers) > 4 * spread AS unusual
FROM (SELECT *, median(headers::DOUBLE) OVER (PARTITION BY store_id, is_workday) AS median_headers FROM daily_bills)
WINDOW class AS (PARTITION BY store_id, is_workday)
