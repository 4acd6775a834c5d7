-- Every version of every item, discount and header, the stored row being version 0.
SELECT DISTINCT 'pos_items' AS table_name, store_id, row_id, 0::BIGINT AS version, false AS deleted,
       business_date, sold_at AS stamped_at, line_total AS amount, cancelled, transferred
FROM pos_items
UNION ALL BY NAME
SELECT DISTINCT 'pos_discounts' AS table_name, store_id, row_id, 0 AS version, false AS deleted,
       business_date, received_at AS stamped_at, amount, cancelled
FROM pos_discounts
UNION ALL BY NAME
SELECT DISTINCT 'pos_headers' AS table_name, store_id, row_id, 0 AS version, false AS deleted,
       opened_at AS stamped_at, subtotal AS amount, cancelled
FROM pos_headers
UNION ALL BY NAME
SELECT DISTINCT table_name, store_id, row_id, version, deleted, change_id, changed_at, cancelled, transferred,
       if(table_name = 'pos_headers', NULL, business_date) AS business_date,
       CASE table_name WHEN 'pos_items' THEN sold_at WHEN 'pos_discounts' THEN received_at ELSE opened_at END
           AS stamped_at,
       CASE table_name WHEN 'pos_items' THEN line_total WHEN 'pos_discounts' THEN amount ELSE subtotal END AS amount
FROM pos_changes
WHERE table_name IN ('pos_items', 'pos_discounts', 'pos_headers')
