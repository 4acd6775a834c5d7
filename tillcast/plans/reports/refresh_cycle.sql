-- The page and the logged tab count of each refresh; nothing is logged after an evening zero.
-- uses: cycle_instants AS instants, report_render
SELECT store_id, as_of,
       if(bool_or(o.open_tabs = 0 AND hour(as_of) >= 17) OVER earlier, NULL, o.open_tabs) AS logged_tabs,
       report
FROM report_render JOIN open_tabs o USING (store_id, as_of)
WINDOW earlier AS (PARTITION BY store_id ORDER BY as_of ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
