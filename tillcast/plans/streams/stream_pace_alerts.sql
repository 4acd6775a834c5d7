-- The full hours at which the bills so far are outside the range of at least five comparable days.
-- uses: hourly_instants AS instants, bills_before
SELECT store_id, as_of, so_far, usual_min, usual_max, if(so_far > usual_max, 'above', 'below') AS alert
FROM (
    SELECT i.store_id, as_of, count(opened_at) AS so_far
    FROM instants i
    LEFT JOIN pos_headers h ON h.store_id = i.store_id AND opened_at::DATE = as_of::DATE AND opened_at < as_of
    GROUP BY ALL
)
JOIN (
    SELECT store_id, as_of, min(bills) AS usual_min, max(bills) AS usual_max
    FROM bills_before
    WHERE day < as_of::DATE
    GROUP BY ALL
    HAVING count(*) >= 5
) USING (store_id, as_of)
WHERE so_far > usual_max OR so_far < usual_min
