-- The full hours from 12:00 to 18:00 of each store-day with a bill.
SELECT store_id, unnest(generate_series(day + TIME '12:00', day + TIME '18:00', INTERVAL 1 HOUR)) AS as_of
FROM (SELECT DISTINCT store_id, opened_at::DATE AS day FROM pos_headers WHERE opened_at IS NOT NULL)
