-- Guests so far against the usual and the best day.
-- uses: tickets_so_far, baseline_before
SELECT store_id, as_of, tickets, before_avg, before_max,
       tickets - before_avg AS diff_vs_avg, tickets - before_max AS diff_vs_max
FROM tickets_so_far JOIN baseline_before USING (store_id, as_of)
