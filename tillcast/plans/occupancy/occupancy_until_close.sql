-- The samples of each store-day up to its first evening zero.
SELECT store_id, ts, open_tabs
FROM occupancy_samples
WHERE open_tabs IS NOT NULL
QUALIFY coalesce(ts <= min(ts) FILTER (open_tabs = 0 AND hour(ts) >= 17) OVER (PARTITION BY store_id, ts::DATE), true)
