-- Per instant and comparable date, sales less discounts, both before this time.
-- uses: bills_before, valid_discounts
SELECT b.store_id, b.as_of, b.day,
       round(b.sales, 2)
           - round(coalesce(sum(d.amount) FILTER (b.day < b.as_of::DATE OR d.received_at <= b.as_of), 0), 2)
           AS net_amount
FROM bills_before b
LEFT JOIN valid_discounts d
    ON d.store_id = b.store_id AND d.business_date = b.day AND d.received_at::TIME < b.as_of::TIME
GROUP BY b.store_id, b.as_of, b.day, b.sales
