-- The readable entries of the holiday list.
SELECT DISTINCT day
FROM (
    SELECT try_cast('20' || day_text[7:8] || '-' || day_text[4:5] || '-' || day_text[1:2] AS DATE) AS day
    FROM holidays
    WHERE regexp_full_match(day_text, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
)
WHERE day IS NOT NULL
