-- Each store's valid discounts after the base date.
SELECT store_id, count(counted) AS discount_count, coalesce(sum(counted), 0)::DECIMAL(19, 4) AS discount_total
FROM (
    SELECT store_id, if(business_date > DATE '2017-01-02' AND amount > 0 AND NOT cancelled, amount, NULL) AS counted
    FROM pos_discounts
)
GROUP BY ALL
