-- The tabs open at each instant.
-- uses: instants
SELECT i.store_id, i.as_of, count(t.tab_id) AS open_tabs
FROM instants i
LEFT JOIN pos_tabs t
    ON t.store_id = i.store_id
    AND t.opened_at <= i.as_of
    AND coalesce(t.closed_at, if(t.status = 'open', TIMESTAMP 'infinity', NULL)) > i.as_of
GROUP BY ALL
