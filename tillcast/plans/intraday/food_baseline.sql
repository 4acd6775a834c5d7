-- The usual kilograms of food before this time, in all and per bill.
-- uses: bills_before, valid_items
SELECT store_id, as_of,
       ((2 * grams + sign(grams) * days) // nullif(2 * days, 0) * 0.001)::DECIMAL(18, 3) AS food_kg_avg,
       ((2 * paired + sign(paired) * bills) // (2 * bills) * 0.001)::DECIMAL(18, 3) AS food_per_person_avg
FROM (
    SELECT store_id, as_of, sum(grams) AS grams, count(grams) AS days,
           sum(grams) FILTER (bills IS NOT NULL) AS paired, sum(bills) AS bills
    FROM instants
    LEFT JOIN (
        SELECT h.store_id, h.as_of, h.day, (sum(quantity) * 1000)::BIGINT AS grams
        FROM history_dates h
        JOIN valid_items v ON v.store_id = h.store_id AND v.business_date = h.day AND v.sold_at::TIME < h.as_of::TIME
        WHERE group_id = 12 AND quantity IS NOT NULL AND (h.day < h.as_of::DATE OR v.sold_at <= h.as_of)
        GROUP BY ALL
    ) USING (store_id, as_of)
    LEFT JOIN bills_before USING (store_id, as_of, day)
    GROUP BY ALL
)
