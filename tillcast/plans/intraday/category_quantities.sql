-- Today's quantities so far per product category.
-- uses: instants, valid_items
SELECT i.store_id, i.as_of,
       trunc(coalesce(sum(quantity) FILTER (group_id = 9), 0))::BIGINT AS drinks,
       coalesce(sum(quantity) FILTER (group_id = 12), 0)::DECIMAL(18, 3) AS food_kg,
       trunc(coalesce(sum(quantity) FILTER (group_id = 4), 0))::BIGINT AS desserts,
       trunc(coalesce(sum(quantity) FILTER (group_id = 11), 0))::BIGINT AS candy
FROM instants i
LEFT JOIN valid_items v ON v.store_id = i.store_id AND v.business_date = i.as_of::DATE AND v.sold_at <= i.as_of
GROUP BY ALL
