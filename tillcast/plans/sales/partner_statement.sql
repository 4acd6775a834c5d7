-- The partner's discounts per store and month.
-- uses: valid_discounts
SELECT store_id, date_trunc('month', business_date)::DATE AS month,
       count(*) FILTER (is_partner) AS partner_count,
       coalesce(sum(amount) FILTER (is_partner), 0)::DECIMAL(19, 4) AS partner_amount,
       count(DISTINCT business_date) FILTER (is_partner) AS partner_days,
       count(*) FILTER (is_variant) AS variant_count,
       coalesce(sum(amount) FILTER (is_variant), 0)::DECIMAL(19, 4) AS variant_amount,
       sum(amount)::DECIMAL(19, 4) AS discount_total,
       partner_amount::DOUBLE / discount_total::DOUBLE AS partner_share
FROM (
    SELECT *, plain_name = 'ACME TV' AS is_partner, plain_name LIKE '%ACME%' AND NOT is_partner AS is_variant
    FROM valid_discounts
)
WHERE business_date IS NOT NULL
GROUP BY store_id, month
