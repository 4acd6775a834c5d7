-- The comparable dates of each instant, up to and including its own.
-- uses: instants, days_off
SELECT store_id, as_of, day
FROM (
    SELECT store_id, as_of, unnest(generate_series(DATE '2017-01-03', as_of::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM instants
)
WHERE (isodow(day) <> 6) = (isodow(as_of) <= 5 AND as_of::DATE NOT IN (FROM days_off))
