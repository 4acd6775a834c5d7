-- Each store's log with minutes down the side and its dates across the top.
-- uses: occupancy_upsert
WITH dates AS (SELECT DISTINCT store_id, day FROM occupancy_upsert)
SELECT store_id, 'minute' AS row_label, string_agg(strftime(day, '%y%m%d'), ',' ORDER BY day) AS cells
FROM dates
GROUP BY store_id
UNION ALL
SELECT store_id, minute, string_agg(coalesce(open_tabs::VARCHAR, ''), ',' ORDER BY day)
FROM (SELECT DISTINCT store_id, minute FROM occupancy_upsert)
JOIN dates USING (store_id)
LEFT JOIN occupancy_upsert USING (store_id, day, minute)
GROUP BY store_id, minute
