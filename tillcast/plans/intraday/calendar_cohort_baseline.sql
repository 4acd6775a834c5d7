-- The before and after baselines from earlier days of the same calendar class.
-- uses: instants, daily_bills
WITH classed AS (
    SELECT *, isodow(as_of) <= 5 AND as_of::DATE NOT IN (FROM days_off) AS is_workday FROM instants
)
SELECT store_id, as_of, is_workday,
       floor(avg(earlier))::BIGINT AS before_avg, min(earlier) AS before_min, max(earlier) AS before_max,
       floor(avg(later))::BIGINT AS after_avg, min(later) AS after_min, max(later) AS after_max
FROM classed
LEFT JOIN (
    SELECT i.store_id, i.as_of, d.day,
           nullif(count(*) FILTER (h.opened_at::TIME < i.as_of::TIME), 0) AS earlier,
           nullif(count(*) FILTER (h.opened_at::TIME > i.as_of::TIME), 0) AS later
    FROM classed i
    JOIN daily_bills d ON d.store_id = i.store_id AND d.is_workday = i.is_workday AND d.day < i.as_of::DATE
    JOIN pos_headers h ON h.store_id = d.store_id AND h.opened_at::DATE = d.day
    GROUP BY ALL
) USING (store_id, as_of)
GROUP BY ALL
