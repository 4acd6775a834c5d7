-- The number of bills per store and date of history, with the date's class.
-- uses: days_off
SELECT *, isodow(day) <= 5 AND day NOT IN (FROM days_off) AS is_workday
FROM (
    SELECT store_id, opened_at::DATE AS day, count(*) AS headers
    FROM pos_headers
    WHERE opened_at::DATE > DATE '2017-01-02'
    GROUP BY ALL
)
