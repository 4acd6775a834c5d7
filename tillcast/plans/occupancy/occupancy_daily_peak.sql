-- The most tabs open at any opening of each store-day, and the first opening that reaches it.
-- uses: tab_openings AS instants, open_tabs
SELECT store_id, as_of::DATE AS day, sum(opened)::BIGINT AS tabs_opened, max(o.open_tabs) AS peak_tabs,
       first(as_of ORDER BY o.open_tabs DESC, as_of) AS peak_at
FROM instants JOIN open_tabs o USING (store_id, as_of)
GROUP BY ALL
