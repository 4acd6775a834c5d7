-- One row per closed, uncancelled sale of a known mode with a valid payment.
SELECT store_id, source, operation_id, o.business_date, s.closed_at, sale_mode_id, upper(m.name) AS mode, s.party_size,
       sum(coalesce(p.amount, 0))::DECIMAL(19, 4) AS total
FROM pos_operations o
JOIN pos_sales s USING (store_id, source, operation_id)
JOIN pos_payments p USING (store_id, source, operation_id)
JOIN sale_modes m USING (sale_mode_id)
WHERE o.op_type = 'sale' AND NOT o.cancelled AND s.closed AND p.cancelled IS NOT TRUE
GROUP BY ALL
