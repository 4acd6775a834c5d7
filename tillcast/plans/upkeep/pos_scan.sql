-- Row counts, date range and money total per table and store.
SELECT table_name, store_id, count(*) AS row_count, count(*) - count(day) AS undated_rows,
       count(DISTINCT day) AS days, min(day) AS first_day, max(day) AS last_day, sum(amount)::DECIMAL(19, 4) AS total
FROM (
    SELECT 'pos_items' AS table_name, store_id, business_date AS day, line_total AS amount FROM pos_items
    UNION ALL SELECT 'pos_discounts', store_id, business_date, amount FROM pos_discounts
    UNION ALL SELECT 'pos_headers', store_id, opened_at::DATE, subtotal FROM pos_headers
    UNION ALL SELECT 'pos_tabs', store_id, opened_at::DATE, NULL FROM pos_tabs
    UNION ALL SELECT 'pos_operations', store_id, business_date, NULL FROM pos_operations
    UNION ALL
    SELECT 'pos_sales', store_id, business_date, NULL
    FROM pos_sales LEFT JOIN pos_operations USING (store_id, source, operation_id)
    UNION ALL
    SELECT 'pos_payments', store_id, business_date, amount
    FROM pos_payments LEFT JOIN pos_operations USING (store_id, source, operation_id)
)
GROUP BY ALL
