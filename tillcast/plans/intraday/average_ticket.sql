-- Net revenue per guest so far.
-- uses: tickets_so_far, net_revenue
SELECT store_id, as_of, tickets, n.net_revenue,
       (((n.net_revenue * 20000)::HUGEINT + sign(n.net_revenue) * abs(tickets)) // nullif(2 * tickets, 0) * 0.0001)
           ::DECIMAL(19, 4) AS avg_ticket
FROM tickets_so_far JOIN net_revenue n USING (store_id, as_of)
