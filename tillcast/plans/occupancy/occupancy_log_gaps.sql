-- The runs of expected minutes without a sample.
WITH logged AS (
    SELECT store_id, date_trunc('minute', ts) AS minute, open_tabs FROM occupancy_samples WHERE open_tabs IS NOT NULL
), days AS (
    SELECT store_id, minute::DATE AS day, min(minute) FILTER (open_tabs = 0 AND hour(minute) >= 17) AS closing
    FROM logged
    GROUP BY ALL
), missing AS (
    SELECT store_id,
           unnest(generate_series(day + TIME '11:30', least(day + TIME '18:58', closing), INTERVAL 1 MINUTE)) AS minute
    FROM days
    EXCEPT
    SELECT store_id, minute FROM logged
)
SELECT store_id, min(minute) AS gap_start, max(minute) AS gap_end, count(*) AS missing_minutes
FROM (SELECT *, minute - to_minutes(row_number() OVER (PARTITION BY store_id ORDER BY minute)) AS run FROM missing)
GROUP BY store_id, run
