-- Today's discounts so far, the partner's and the others.
-- uses: instants, valid_discounts
SELECT i.store_id, i.as_of,
       coalesce(sum(amount), 0)::DECIMAL(19, 4) AS discount_total,
       coalesce(sum(amount) FILTER (plain_name = 'ACME TV'), 0)::DECIMAL(19, 4) AS partner_amount,
       count(*) FILTER (plain_name = 'ACME TV') AS partner_count,
       count(*) FILTER (plain_name LIKE '%ACME%') AS partner_customers,
       coalesce(sum(amount) FILTER (plain_name <> 'ACME TV'), 0)::DECIMAL(19, 4) AS other_amount,
       count(*) FILTER (plain_name <> 'ACME TV') AS other_count
FROM instants i
LEFT JOIN valid_discounts d ON d.store_id = i.store_id AND d.business_date = i.as_of::DATE AND d.received_at <= i.as_of
GROUP BY ALL
