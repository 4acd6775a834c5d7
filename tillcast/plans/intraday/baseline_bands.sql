-- Percentiles of the daily number of bills before this time.
-- uses: bills_before
SELECT store_id, as_of, count(bills) AS days,
       min(bills) FILTER (10 * at_or_below >= 1 * size) AS p10,
       min(bills) FILTER (10 * at_or_below >= 5 * size) AS p50,
       min(bills) FILTER (10 * at_or_below >= 9 * size) AS p90
FROM instants
LEFT JOIN (
    SELECT *,
           count(*) OVER (PARTITION BY store_id, as_of ORDER BY bills) AS at_or_below,
           count(*) OVER (PARTITION BY store_id, as_of) AS size
    FROM bills_before
) USING (store_id, as_of)
GROUP BY ALL
