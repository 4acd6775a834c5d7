-- Sold lines, discounts, payments and bills per store-day, and the gaps between them.
-- uses: valid_items, valid_discounts, paid_sales
SELECT store_id, day,
       coalesce(sum(amount) FILTER (kind = 'item'), 0)::DECIMAL(19, 4) AS item_sales,
       coalesce(sum(amount) FILTER (kind = 'discount'), 0)::DECIMAL(19, 4) AS discounts,
       coalesce(sum(amount) FILTER (kind = 'payment'), 0)::DECIMAL(19, 4) AS takings,
       coalesce(sum(amount) FILTER (kind = 'bill'), 0)::DECIMAL(19, 4) AS header_sales,
       (header_sales - item_sales)::DECIMAL(19, 4) AS header_gap,
       (takings - item_sales + discounts)::DECIMAL(19, 4) AS cash_gap,
       abs(header_gap) < 0.01 AND abs(cash_gap) < 0.01 AS balanced
FROM (
    SELECT store_id, business_date AS day, 'item' AS kind, line_total AS amount FROM valid_items
    UNION ALL SELECT store_id, business_date, 'discount', amount FROM valid_discounts
    UNION ALL SELECT store_id, business_date, 'payment', total FROM paid_sales
    UNION ALL SELECT store_id, opened_at::DATE, 'bill', subtotal FROM pos_headers WHERE NOT cancelled
)
WHERE day IS NOT NULL
GROUP BY store_id, day
