-- The 449 reporting instants of each store-day on which a tab was opened.
SELECT store_id, unnest(generate_series(day + TIME '11:30:59', day + TIME '18:58:59', INTERVAL 1 MINUTE)) AS as_of
FROM (SELECT DISTINCT store_id, opened_at::DATE AS day FROM pos_tabs WHERE opened_at IS NOT NULL)
