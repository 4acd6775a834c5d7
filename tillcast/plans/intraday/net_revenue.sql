-- Today's item sales so far less its discounts.
-- uses: discount_breakdown, valid_items
SELECT i.store_id, i.as_of,
       sum(line_total)::DECIMAL(19, 4) AS gross_sales,
       i.discount_total,
       (sum(line_total) - i.discount_total)::DECIMAL(19, 4) AS net_revenue
FROM discount_breakdown i
LEFT JOIN valid_items v ON v.store_id = i.store_id AND v.business_date = i.as_of::DATE AND v.sold_at <= i.as_of
GROUP BY i.store_id, i.as_of, i.discount_total
