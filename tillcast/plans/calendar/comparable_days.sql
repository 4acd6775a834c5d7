-- The past days with which each requested day is compared.
-- uses: daily_bills
SELECT r.store_id, r.day, h.day AS history_day, r.is_workday, h.headers
FROM (
    SELECT DISTINCT store_id, as_of::DATE AS day,
           isodow(as_of) <= 5 AND as_of::DATE NOT IN (FROM days_off) AS is_workday
    FROM refresh_requests
) r
JOIN daily_bills h ON h.store_id = r.store_id AND h.day <= r.day AND (isodow(h.day) <> 6) = r.is_workday
