-- The names on at least 1% of each month's non-partner discounts.
-- uses: valid_discounts
SELECT date_trunc('month', business_date)::DATE AS month, plain_name AS name, count(*) AS uses,
       (sum(uses) OVER (PARTITION BY month))::BIGINT AS month_rows
FROM valid_discounts
WHERE business_date IS NOT NULL AND plain_name <> 'ACME TV'
GROUP BY month, plain_name
QUALIFY 100 * uses >= month_rows
