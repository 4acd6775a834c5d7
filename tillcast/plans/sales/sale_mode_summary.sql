-- People, takings and mean ticket per store, date and sale mode.
-- uses: paid_sales
SELECT store_id, business_date, sale_mode_id, mode,
       count(*) AS paid_count,
       sum(party_size)::BIGINT AS people,
       sum(total)::DECIMAL(19, 4) AS total,
       if(sale_mode_id IN (3, 4), 'people', 'services') AS unit,
       ((sum(total) * 10000)::HUGEINT // nullif(sum(party_size) * 100, 0) * 0.01)::DECIMAL(15, 2) AS mode_ticket
FROM paid_sales
WHERE business_date IS NOT NULL
GROUP BY store_id, business_date, sale_mode_id, mode
