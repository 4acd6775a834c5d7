-- The 449 reporting instants of each store-day with a bill, and their shift.
SELECT store_id, as_of,
       if(as_of::TIME > TIME '18:00', 'dinner', 'lunch') AS shift,
       as_of::DATE + if(shift = 'lunch', TIME '11:00', TIME '17:30') AS shift_start,
       as_of::DATE + if(shift = 'lunch', TIME '17:00', TIME '23:59') AS shift_end
FROM (
    SELECT store_id, unnest(generate_series(day + TIME '11:30:59', day + TIME '18:58:59', INTERVAL 1 MINUTE)) AS as_of
    FROM (SELECT DISTINCT store_id, opened_at::DATE AS day FROM pos_headers WHERE opened_at IS NOT NULL)
)
