-- Daily net revenue and its running total within the month.
-- uses: valid_items, valid_discounts
SELECT store_id, business_date,
       coalesce(sum(net), 0)::DECIMAL(19, 4) AS day_net,
       (sum(day_net) OVER (PARTITION BY store_id, date_trunc('month', business_date) ORDER BY business_date))
           ::DECIMAL(19, 4) AS month_total
FROM (
    SELECT store_id, business_date, line_total AS net FROM valid_items
    UNION ALL
    SELECT store_id, business_date, -amount FROM valid_discounts
)
WHERE business_date IS NOT NULL
GROUP BY store_id, business_date
