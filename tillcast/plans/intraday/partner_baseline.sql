-- The usual number of the partner's customers before this time.
-- uses: history_dates, valid_discounts
SELECT store_id, as_of, count(customers) AS days, floor(avg(customers))::BIGINT AS partner_avg
FROM instants
LEFT JOIN (
    SELECT h.store_id, h.as_of, h.day, count(*) AS customers
    FROM history_dates h
    JOIN valid_discounts d
        ON d.store_id = h.store_id AND d.business_date = h.day AND d.received_at::TIME < h.as_of::TIME
    WHERE plain_name LIKE '%ACME%' AND (h.day < h.as_of::DATE OR d.received_at <= h.as_of)
    GROUP BY ALL
) USING (store_id, as_of)
GROUP BY ALL
