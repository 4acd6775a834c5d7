-- The days whose net revenue at their closing midnight differs from the final one.
-- uses: row_versions
WITH versions AS (
    SELECT *,
           CASE
               WHEN deleted OR cancelled IS NOT FALSE THEN 0
               WHEN table_name = 'pos_items' AND NOT transferred THEN amount
               WHEN table_name = 'pos_discounts' AND amount > 0 THEN -amount
           END AS net
    FROM row_versions
    WHERE table_name <> 'pos_headers'
), viewpoints AS (
    SELECT DISTINCT table_name, store_id, row_id, business_date AS day, unnest([true, false]) AS is_final FROM versions
), winners AS (
    SELECT *
    FROM viewpoints JOIN versions USING (table_name, store_id, row_id)
    WHERE is_final OR changed_at IS NULL OR changed_at < day + 1
    QUALIFY business_date = day AND row_number() OVER (
        PARTITION BY table_name, store_id, row_id, day, is_final
        ORDER BY change_id IS NULL, version DESC, change_id DESC
    ) = 1
)
SELECT store_id, business_date,
       coalesce(sum(net) FILTER (NOT is_final), 0)::DECIMAL(19, 4) AS net_at_close,
       coalesce(sum(net) FILTER (is_final), 0)::DECIMAL(19, 4) AS net_final,
       (net_final - net_at_close)::DECIMAL(19, 4) AS restated_by
FROM winners
GROUP BY store_id, business_date
HAVING restated_by <> 0
