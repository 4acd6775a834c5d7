-- The paid sales with their numbers of payments.
-- uses: paid_sales
SELECT store_id, source, operation_id, business_date, party_size, count(*) AS payments, total
FROM paid_sales JOIN pos_payments USING (store_id, source, operation_id)
WHERE cancelled IS NOT TRUE
GROUP BY ALL
