-- Each weekday that is off, against the store's working days of the same weekday.
-- uses: daily_bills
SELECT s.store_id, o.day,
       if(o.day IN (FROM holiday_dates), 'holiday', 'bridge') AS kind,
       coalesce(b.headers, 0) AS headers,
       coalesce(u.days, 0) AS usual_days,
       u.mean AS usual_headers,
       coalesce(b.headers, 0) / u.mean AS ratio
FROM (SELECT store_id, min(day) AS first_day, max(day) AS last_day FROM daily_bills GROUP BY ALL) s
JOIN days_off o ON o.day BETWEEN first_day AND last_day AND isodow(o.day) <= 5
LEFT JOIN daily_bills b ON b.store_id = s.store_id AND b.day = o.day
LEFT JOIN (
    SELECT store_id, isodow(day) AS weekday, count(*) AS days, avg(headers) AS mean
    FROM daily_bills WHERE is_workday GROUP BY ALL
) u ON u.store_id = s.store_id AND u.weekday = isodow(o.day)
