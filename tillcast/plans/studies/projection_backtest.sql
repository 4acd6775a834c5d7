-- The errors of the hourly projections against each day's outcome.
-- uses: hourly_instants AS instants, revenue_projection, month_to_date
WITH guests AS (
    SELECT store_id, business_date, sum(party_size) AS people FROM paid_sales GROUP BY ALL
), misses AS (
    SELECT p.store_id, as_of, 'tickets' AS measure, (projected_tickets - people) * 10000 AS miss
    FROM revenue_projection p JOIN guests g ON g.store_id = p.store_id AND business_date = as_of::DATE
    UNION ALL
    SELECT p.store_id, as_of, 'revenue', ((projected_revenue - day_net) * 10000)::HUGEINT
    FROM revenue_projection p JOIN month_to_date m ON m.store_id = p.store_id AND business_date = as_of::DATE
)
SELECT store_id, hour(as_of)::INT AS cutoff_hour, measure, count(*) AS days,
       ((2 * sum(miss) + sign(sum(miss)) * days) // (2 * days) * 0.0001)::DECIMAL(19, 4) AS mean_error,
       ((2 * sum(abs(miss)) + days) // (2 * days) * 0.0001)::DECIMAL(19, 4) AS mean_abs_error,
       (max(abs(miss)) * 0.0001)::DECIMAL(19, 4) AS max_abs_error
FROM misses
WHERE miss IS NOT NULL
GROUP BY store_id, cutoff_hour, measure
