-- Mean spend so far times projected guests.
-- uses: average_ticket, ticket_projection
SELECT store_id, as_of, avg_ticket, projected_tickets,
       (avg_ticket * projected_tickets)::DECIMAL(19, 4) AS projected_revenue
FROM average_ticket JOIN ticket_projection USING (store_id, as_of)
