-- The before and after baselines from the bills of the current shift.
-- uses: history_dates
SELECT store_id, as_of, if(as_of::TIME > TIME '18:00', 'dinner', 'lunch') AS shift,
       floor(avg(earlier))::BIGINT AS before_avg, min(earlier) AS before_min, max(earlier) AS before_max,
       floor(avg(later))::BIGINT AS after_avg, min(later) AS after_min, max(later) AS after_max
FROM instants
LEFT JOIN (
    SELECT d.store_id, d.as_of, d.day,
           nullif(count(*) FILTER (h.opened_at::TIME < d.as_of::TIME), 0) AS earlier,
           nullif(count(*) FILTER (h.opened_at::TIME > d.as_of::TIME AND d.day < d.as_of::DATE), 0) AS later
    FROM history_dates d
    JOIN pos_headers h ON h.store_id = d.store_id AND h.opened_at::DATE = d.day
    WHERE if(d.as_of::TIME > TIME '18:00',
             h.opened_at::TIME BETWEEN TIME '17:30' AND TIME '23:59',
             h.opened_at::TIME BETWEEN TIME '11:00' AND TIME '17:00')
    GROUP BY ALL
) USING (store_id, as_of)
GROUP BY store_id, as_of
