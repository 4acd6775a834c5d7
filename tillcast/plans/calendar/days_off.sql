-- The dates that are off whatever their weekday.
-- uses: holiday_dates, bridge_dates
SELECT day FROM holiday_dates UNION SELECT day FROM bridge_dates
