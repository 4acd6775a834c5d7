-- Lines, quantity and revenue per product category over half hours that start every quarter hour.
-- uses: valid_items
SELECT store_id, group_id, period_start, count(*) AS line_count,
       coalesce(sum(quantity), 0)::DECIMAL(18, 3) AS quantity,
       coalesce(sum(line_total), 0)::DECIMAL(19, 4) AS revenue
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, sold_at) - to_minutes(unnest([0, 15])) AS period_start
    FROM (SELECT DISTINCT * FROM valid_items WHERE sold_at IS NOT NULL AND group_id IN (4, 9, 11, 12))
)
GROUP BY ALL
