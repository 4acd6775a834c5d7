-- Food so far plus the mean that comparable days sold after this time, over the days that sold any.
-- uses: category_quantities, history_dates
SELECT store_id, as_of, food_kg,
       ((2 * sum(grams) + sign(sum(grams)) * count(grams)) // nullif(2 * count(grams), 0) * 0.001)::DECIMAL(18, 3)
           AS later_food_avg,
       (food_kg + later_food_avg)::DECIMAL(18, 3) AS projected_food_kg
FROM category_quantities
LEFT JOIN (
    SELECT h.store_id, h.as_of, h.day, (sum(quantity) * 1000)::BIGINT AS grams
    FROM history_dates h
    JOIN valid_items v ON v.store_id = h.store_id AND v.business_date = h.day AND v.sold_at::TIME > h.as_of::TIME
    WHERE group_id = 12 AND h.day < h.as_of::DATE
    GROUP BY ALL
) USING (store_id, as_of)
GROUP BY store_id, as_of, food_kg
