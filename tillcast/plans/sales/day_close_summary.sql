-- The final figures of each store's business day.
-- uses: valid_items, valid_discounts, paid_sales
SELECT store_id, business_date,
       coalesce(sum(party_size), 0)::BIGINT AS tickets,
       coalesce(sum(amount), 0)::DECIMAL(19, 4) AS discount_total,
       (coalesce(sum(line_total), 0) - discount_total)::DECIMAL(19, 4) AS net_revenue,
       coalesce(sum(quantity) FILTER (group_id = 12), 0)::DECIMAL(18, 3) AS food_kg,
       (((net_revenue * 20000)::HUGEINT + sign(net_revenue) * abs(tickets)) // nullif(2 * tickets, 0) * 0.0001)
           ::DECIMAL(19, 4) AS avg_ticket,
       (((food_kg * 2000)::HUGEINT + sign(food_kg) * abs(tickets)) // nullif(2 * tickets, 0) * 0.001)
           ::DECIMAL(18, 3) AS food_per_person
FROM (FROM paid_sales UNION ALL BY NAME FROM valid_items UNION ALL BY NAME FROM valid_discounts)
WHERE business_date IS NOT NULL
GROUP BY store_id, business_date
