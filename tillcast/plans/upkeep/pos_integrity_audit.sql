-- The cases of each fault per store.
WITH numbered AS (
    SELECT store_id, row_number() OVER (PARTITION BY row_id) AS copy,
           business_date IS NULL OR sold_at IS NULL AS undated, cancelled IS NULL OR transferred IS NULL AS unflagged
    FROM pos_items
    UNION ALL
    SELECT store_id, row_number() OVER (PARTITION BY row_id),
           business_date IS NULL OR received_at IS NULL, cancelled IS NULL
    FROM pos_discounts
    UNION ALL
    SELECT store_id, row_number() OVER (PARTITION BY row_id), opened_at IS NULL, cancelled IS NULL FROM pos_headers
)
SELECT store_id, fault, count(*) AS cases
FROM (
    SELECT store_id, 'in_both_sources' AS fault
    FROM pos_operations a JOIN pos_operations b USING (store_id, operation_id)
    WHERE a.source = 'live' AND b.source = 'archive'
    UNION ALL
    SELECT store_id, 'sale_without_operation'
    FROM pos_sales ANTI JOIN pos_operations USING (store_id, source, operation_id)
    UNION ALL
    SELECT store_id, 'payment_without_operation'
    FROM pos_payments ANTI JOIN pos_operations USING (store_id, source, operation_id)
    UNION ALL
    SELECT store_id, 'closed_without_payment'
    FROM pos_sales ANTI JOIN (FROM pos_payments WHERE cancelled IS NOT TRUE) USING (store_id, source, operation_id)
    WHERE closed
    UNION ALL
    SELECT store_id, 'unknown_mode' FROM pos_sales ANTI JOIN sale_modes USING (sale_mode_id)
    UNION ALL
    SELECT store_id, 'tab_reversed' FROM pos_tabs WHERE closed_at < opened_at
    UNION ALL
    SELECT store_id, 'tab_status'
    FROM pos_tabs
    WHERE (status = 'open' AND closed_at IS NOT NULL) OR (status = 'closed' AND closed_at IS NULL)
    UNION ALL
    SELECT store_id, 'repeated_row' FROM numbered WHERE copy > 1
    UNION ALL
    SELECT store_id, 'undated' FROM numbered WHERE undated
    UNION ALL
    SELECT store_id, 'null_flag' FROM numbered WHERE unflagged
)
GROUP BY ALL
