-- The listing of all measures at each instant, seven of them with a mark and the value they are compared with.
-- uses: snapshot
WITH shown AS (
    SELECT *, lag(value) OVER (PARTITION BY store_id, measure ORDER BY as_of) AS previous
    FROM (SELECT store_id, as_of, COLUMNS(* EXCLUDE (store_id, as_of))::VARCHAR FROM snapshot)
    UNPIVOT (value FOR measure IN (COLUMNS(* EXCLUDE (store_id, as_of))))
), compared AS (
    SELECT store_id, as_of, measure, value,
           CASE
               WHEN measure IN ('projected_revenue', 'avg_ticket') THEN coalesce(previous, '0.0000')
               WHEN measure IN ('projected_tickets', 'diff_vs_avg', 'diff_vs_max') THEN coalesce(previous, '0')
               WHEN measure = 'food_kg' THEN food_kg_avg::VARCHAR
               WHEN measure = 'food_per_person' THEN food_per_person_avg::VARCHAR
           END AS other,
           ['<font color="red">&#x25BC;</font>', ' ', '<font color="green">&#x25B2;</font>']
               [2 + sign(value::DECIMAL(30, 4) - other::DECIMAL(30, 4))] AS mark
    FROM shown JOIN snapshot USING (store_id, as_of)
)
SELECT store_id, as_of,
       strftime(as_of, '<h1>%d/%m/%Y %H:%M:%S</h1>') || replace(
           string_agg('<p>' || measure || '=' || value || coalesce(mark || '(' || other || ')', '') || '</p>',
                      '' ORDER BY measure),
           '.', ',') AS report
FROM compared
GROUP BY store_id, as_of
