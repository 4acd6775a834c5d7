-- The typical count per store, class of day and minute.
-- uses: occupancy_upsert, days_off
SELECT store_id, is_workday, minute, count(*) AS days,
       avg(open_tabs) AS mean_tabs, median(open_tabs::DOUBLE) AS median_tabs, max(open_tabs) AS max_tabs
FROM (SELECT *, isodow(day) <= 5 AND day NOT IN (FROM days_off) AS is_workday FROM occupancy_upsert)
GROUP BY ALL
