-- Number, sum and extremes of the daily bills before and after each reporting time, from all dates at once.
-- uses: refresh_grid
SELECT store_id, if(isodow(as_of) = 6, 'saturday', 'other') AS cohort, strftime(as_of, '%H:%M:%S') AS cutoff,
       count(earlier) AS before_days, coalesce(sum(earlier), 0)::BIGINT AS before_sum,
       min(earlier) AS before_min, max(earlier) AS before_max,
       count(later) AS after_days, coalesce(sum(later), 0)::BIGINT AS after_sum,
       min(later) AS after_min, max(later) AS after_max
FROM (
    SELECT g.store_id, as_of,
           nullif(count(*) FILTER (opened_at < as_of), 0) AS earlier,
           nullif(count(*) FILTER (opened_at > as_of), 0) AS later
    FROM refresh_grid g JOIN pos_headers h ON h.store_id = g.store_id AND opened_at::DATE = as_of::DATE
    WHERE as_of::DATE > DATE '2017-01-02'
    GROUP BY ALL
)
GROUP BY ALL
