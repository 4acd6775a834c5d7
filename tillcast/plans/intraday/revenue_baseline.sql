-- The usual, lowest and highest of the daily net amounts.
-- uses: instants, daily_net_revenue
SELECT store_id, as_of, count(net_amount) AS days,
       (((sum(net_amount) * 20000)::HUGEINT + sign(sum(net_amount)) * days) // nullif(2 * days, 0) * 0.0001)
           ::DECIMAL(19, 4) AS revenue_avg,
       min(net_amount)::DECIMAL(19, 4) AS revenue_min,
       max(net_amount)::DECIMAL(19, 4) AS revenue_max
FROM instants LEFT JOIN daily_net_revenue USING (store_id, as_of)
GROUP BY store_id, as_of
