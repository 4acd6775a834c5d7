-- Every date of the years in use, with its class.
-- uses: days_off
SELECT day,
       day IN (FROM holiday_dates) AS is_holiday,
       day IN (FROM bridge_dates) AS is_bridge,
       isodow(day) <= 5 AND day NOT IN (FROM days_off) AS is_workday
FROM (
    SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT year(day) AS y FROM holiday_dates UNION SELECT year(as_of) FROM refresh_requests)
)
