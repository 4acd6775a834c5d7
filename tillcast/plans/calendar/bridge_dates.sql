-- The Fridays after a holiday and the Mondays before one.
-- uses: holiday_dates
SELECT day + 1 AS day FROM holiday_dates WHERE isodow(day) = 4
UNION
SELECT day - 1 FROM holiday_dates WHERE isodow(day) = 2
