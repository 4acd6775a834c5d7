-- People who have paid today plus open tabs.
-- uses: open_tabs, paid_sales
SELECT i.store_id, i.as_of,
       count(p.operation_id) AS paid_count,
       sum(p.party_size)::BIGINT AS paid_people,
       i.open_tabs,
       (sum(p.party_size) + i.open_tabs)::BIGINT AS tickets
FROM open_tabs i
LEFT JOIN paid_sales p ON p.store_id = i.store_id AND p.business_date = i.as_of::DATE AND p.closed_at <= i.as_of
GROUP BY i.store_id, i.as_of, i.open_tabs
