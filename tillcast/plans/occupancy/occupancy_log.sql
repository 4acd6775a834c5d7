-- The open tabs of every minute up to the first evening zero.
-- uses: occupancy_series
SELECT store_id, as_of::DATE AS day, strftime(as_of, '%H:%M') AS minute, open_tabs
FROM occupancy_series
QUALIFY coalesce(as_of <= min(as_of) FILTER (open_tabs = 0 AND hour(as_of) >= 17)
                 OVER (PARTITION BY store_id, day), true)
