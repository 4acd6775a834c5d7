-- Guests so far plus the usual number of later bills.
-- uses: tickets_so_far, baseline_after
SELECT store_id, as_of, tickets, after_avg, tickets + after_avg AS projected_tickets
FROM tickets_so_far JOIN baseline_after USING (store_id, as_of)
