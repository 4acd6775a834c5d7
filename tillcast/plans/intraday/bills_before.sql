-- Per instant and comparable date, the bills opened earlier in the day and their uncancelled subtotals.
-- uses: history_dates
SELECT d.store_id, d.as_of, d.day, count(*) AS bills, sum(subtotal) FILTER (NOT cancelled) AS sales
FROM history_dates d
JOIN pos_headers h ON h.store_id = d.store_id AND h.opened_at::DATE = d.day AND h.opened_at::TIME < d.as_of::TIME
GROUP BY ALL
