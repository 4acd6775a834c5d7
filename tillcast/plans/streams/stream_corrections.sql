-- The daily figures of the rows that stand after all changes.
-- uses: standing_rows
SELECT store_id, if(table_name = 'pos_headers', stamped_at::DATE, business_date) AS day,
       coalesce(sum(amount) FILTER (table_name = 'pos_items' AND NOT cancelled AND NOT transferred), 0)::DECIMAL(19, 4)
           AS gross_sales,
       coalesce(sum(amount) FILTER (table_name = 'pos_discounts' AND NOT cancelled AND amount > 0), 0)::DECIMAL(19, 4)
           AS discount_total,
       (gross_sales - discount_total)::DECIMAL(19, 4) AS net_revenue,
       count(*) FILTER (table_name = 'pos_headers') AS headers,
       coalesce(sum(amount) FILTER (table_name = 'pos_headers' AND NOT cancelled), 0)::DECIMAL(19, 4) AS header_sales
FROM standing_rows
WHERE day IS NOT NULL
GROUP BY store_id, day
