-- Each store-day's five nearest earlier days by bills per quarter hour before 13:00.
WITH quarters AS (
    SELECT store_id, opened_at::DATE AS day, list(hour(opened_at) * 4 + minute(opened_at) // 15) AS opened
    FROM pos_headers
    WHERE opened_at::DATE > DATE '2017-01-02'
    GROUP BY ALL
), curves AS (
    SELECT store_id, day,
           [len([q FOR q IN opened IF q = slot]) FOR slot IN range(52)] AS curve,
           len([q FOR q IN opened IF q >= 52]) AS later_headers
    FROM quarters
), pairs AS (
    SELECT a.store_id, a.day, b.day AS similar_day,
           list_sum([(a.curve[i] - b.curve[i]) * (a.curve[i] - b.curve[i]) FOR i IN range(1, 53)])::BIGINT AS distance,
           b.later_headers
    FROM curves a JOIN curves b ON a.store_id = b.store_id AND b.day < a.day
)
SELECT store_id, day,
       (row_number() OVER (PARTITION BY store_id, day ORDER BY distance, similar_day DESC))::INT AS place,
       similar_day, distance, later_headers
FROM pairs
QUALIFY place <= 5
