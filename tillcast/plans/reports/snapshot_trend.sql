-- The five headline measures against the store's previous instant.
-- uses: snapshot
SELECT store_id, as_of, measure,
       value::DECIMAL(19, 4) AS current_value,
       (lag(value, 1, 0) OVER (PARTITION BY store_id, measure ORDER BY as_of))::DECIMAL(19, 4) AS previous_value,
       ['down', 'flat', 'up'][2 + sign(current_value - previous_value)] AS direction
FROM snapshot
UNPIVOT (value FOR measure IN (projected_revenue, avg_ticket, projected_tickets, diff_vs_avg, diff_vs_max))
