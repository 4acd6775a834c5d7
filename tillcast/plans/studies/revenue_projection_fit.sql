-- The least-squares line from item sales by each full hour to the day's final item sales.
-- uses: valid_items
SELECT store_id, cutoff_hour, count(*) AS days,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
       if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r2
FROM (
    SELECT store_id, business_date, cutoff_hour,
           coalesce(sum(line_total) FILTER (sold_at <= business_date + to_hours(cutoff_hour)), 0)::DOUBLE AS x,
           sum(line_total)::DOUBLE AS y
    FROM (SELECT *, unnest(range(12, 19))::INT AS cutoff_hour FROM valid_items)
    WHERE business_date > DATE '2017-01-02' AND line_total IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
