-- Per instant and comparable date, sales before this time less the day's discounts.
-- uses: bills_before, valid_discounts
SELECT b.store_id, b.as_of, b.day,
       round(b.sales, 2)::DECIMAL(15, 2) AS sales_amount,
       round(sum(d.amount), 2)::DECIMAL(15, 2) AS discount_amount,
       (round(b.sales, 2) - round(sum(d.amount), 2))::DECIMAL(15, 2) AS net_amount
FROM bills_before b
JOIN valid_discounts d ON d.store_id = b.store_id AND d.business_date = b.day
WHERE b.sales IS NOT NULL AND (b.day < b.as_of::DATE OR d.received_at <= b.as_of)
GROUP BY b.store_id, b.as_of, b.day, b.sales
