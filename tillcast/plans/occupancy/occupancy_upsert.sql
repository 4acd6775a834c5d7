-- The last sample of each store and minute.
SELECT store_id, ts::DATE AS day, strftime(ts, '%H:%M') AS minute, ts, open_tabs
FROM occupancy_samples
WHERE open_tabs IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id, day, minute ORDER BY ts DESC, open_tabs DESC) = 1
