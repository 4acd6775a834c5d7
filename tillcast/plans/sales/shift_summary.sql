-- Bills, sales, food and discounts per store, day and shift.
-- uses: valid_items, valid_discounts
SELECT store_id, day,
       CASE
           WHEN ts::TIME BETWEEN TIME '11:00' AND TIME '17:00' THEN 'lunch'
           WHEN ts::TIME BETWEEN TIME '17:30' AND TIME '23:59' THEN 'dinner'
           ELSE 'outside'
       END AS shift,
       count(opened_at) AS headers,
       coalesce(sum(line_total), 0)::DECIMAL(19, 4) AS gross_sales,
       coalesce(sum(quantity) FILTER (group_id = 12), 0)::DECIMAL(18, 3) AS food_kg,
       coalesce(sum(amount), 0)::DECIMAL(19, 4) AS discount_total,
       (gross_sales - discount_total)::DECIMAL(19, 4) AS net_revenue
FROM (
    SELECT *, opened_at::DATE AS day, opened_at AS ts FROM pos_headers
    UNION ALL BY NAME SELECT *, business_date AS day, sold_at AS ts FROM valid_items
    UNION ALL BY NAME SELECT *, business_date AS day, received_at AS ts FROM valid_discounts
)
WHERE day IS NOT NULL AND ts IS NOT NULL
GROUP BY store_id, day, shift
