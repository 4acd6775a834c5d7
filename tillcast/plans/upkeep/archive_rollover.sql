-- The operations after the live ones from before 2017-03-08 are folded into the archive.
WITH due AS (
    SELECT store_id, operation_id FROM pos_operations WHERE source = 'live' AND business_date < DATE '2017-03-08'
), operations AS (
    SELECT o.*,
           EXISTS (FROM due d WHERE d.store_id = o.store_id AND d.operation_id = o.operation_id) AS is_due,
           EXISTS (FROM pos_operations a
                   WHERE a.store_id = o.store_id AND a.operation_id = o.operation_id AND a.source = 'archive')
               AS is_archived
    FROM pos_operations o
)
SELECT store_id, if(is_due, 'archive', source) AS source, operation_id,
       CASE WHEN NOT is_due THEN 'kept' WHEN is_archived THEN 'merged' ELSE 'moved' END AS outcome,
       business_date, cancelled,
       coalesce(sales, 0) AS sale_rows,
       coalesce(payments, 0) AS payment_rows,
       coalesce(paid, 0)::DECIMAL(19, 4) AS payment_total
FROM operations
LEFT JOIN (SELECT store_id, source, operation_id, count(*) AS sales FROM pos_sales GROUP BY ALL)
    USING (store_id, source, operation_id)
LEFT JOIN (
    SELECT store_id, source, operation_id, count(*) AS payments, sum(amount) AS paid FROM pos_payments GROUP BY ALL
) USING (store_id, source, operation_id)
WHERE NOT (is_due AND is_archived AND operations.source = 'live')
