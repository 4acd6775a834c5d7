-- Paid sales by every combination of month, store and sale mode.
-- uses: paid_sales
SELECT month, store_id, sale_mode_id, count(*) AS paid_count, count(DISTINCT store) AS stores,
       coalesce(sum(party_size), 0)::BIGINT AS people,
       sum(total)::DECIMAL(19, 4) AS takings,
       (((takings * 20000)::HUGEINT + sign(takings) * abs(people)) // nullif(2 * people, 0) * 0.0001)::DECIMAL(19, 4)
           AS spend_per_person
FROM (SELECT *, date_trunc('month', business_date)::DATE AS month, store_id AS store FROM paid_sales)
WHERE month IS NOT NULL
GROUP BY CUBE (month, store_id, sale_mode_id)
HAVING paid_count > 0
