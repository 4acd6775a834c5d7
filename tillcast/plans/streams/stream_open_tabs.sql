-- Openings and closings per minute, and the tabs open at its end.
SELECT store_id, date_trunc('minute', ts) AS minute_start,
       count(*) FILTER (opens) AS opened,
       count(*) FILTER (NOT opens) AS closed,
       (sum(opened - closed) OVER (PARTITION BY store_id ORDER BY minute_start))::BIGINT AS open_tabs
FROM (
    SELECT store_id, opened_at AS ts, true AS opens
    FROM pos_tabs
    WHERE closed_at > opened_at OR (opened_at IS NOT NULL AND closed_at IS NULL AND status = 'open')
    UNION ALL
    SELECT store_id, closed_at, false FROM pos_tabs WHERE closed_at > opened_at
)
GROUP BY store_id, minute_start
