-- The usual, lowest and highest number of bills before this time.
-- uses: bills_before
SELECT store_id, as_of, count(bills) AS days,
       floor(avg(bills))::BIGINT AS before_avg, min(bills) AS before_min, max(bills) AS before_max
FROM instants LEFT JOIN bills_before USING (store_id, as_of)
GROUP BY ALL
