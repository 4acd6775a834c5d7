-- The usual, lowest and highest number of bills after this time.
-- uses: history_dates
SELECT store_id, as_of, count(bills) AS days,
       floor(avg(bills))::BIGINT AS after_avg, min(bills) AS after_min, max(bills) AS after_max
FROM instants
LEFT JOIN (
    SELECT d.store_id, d.as_of, d.day, count(*) AS bills
    FROM history_dates d
    JOIN pos_headers h ON h.store_id = d.store_id AND h.opened_at::DATE = d.day AND h.opened_at::TIME > d.as_of::TIME
    WHERE d.day < d.as_of::DATE
    GROUP BY ALL
) USING (store_id, as_of)
GROUP BY ALL
