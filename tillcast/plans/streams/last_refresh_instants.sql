-- The last refresh of 2017-03-08 for every store that has a till row.
SELECT store_id, TIMESTAMP '2017-03-08 18:58:59' AS as_of
FROM (
    SELECT store_id FROM pos_operations UNION SELECT store_id FROM pos_sales UNION SELECT store_id FROM pos_payments
    UNION SELECT store_id FROM pos_tabs UNION SELECT store_id FROM pos_items UNION SELECT store_id FROM pos_discounts
    UNION SELECT store_id FROM pos_headers
)
