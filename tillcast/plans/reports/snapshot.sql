-- All 32 measures at each instant, with 0 for whatever is unknown.
-- uses: revenue_projection, pace_vs_baseline, revenue_baseline, partner_baseline, food_vs_baseline, month_to_date
SELECT store_id, as_of,
       coalesce(t.tickets, 0) AS tickets,
       coalesce(projected_tickets, 0) AS projected_tickets,
       coalesce(diff_vs_avg, 0) AS diff_vs_avg,
       coalesce(diff_vs_max, 0) AS diff_vs_max,
       coalesce(b.before_avg, 0) AS before_avg,
       coalesce(b.before_min, 0) AS before_min,
       coalesce(b.before_max, 0) AS before_max,
       coalesce(after_avg, 0) AS after_avg,
       coalesce(after_min, 0) AS after_min,
       coalesce(after_max, 0) AS after_max,
       coalesce(if(paid_count = 0, 0, n.net_revenue), 0) AS net_revenue,
       coalesce(revenue_avg, 0) AS revenue_avg,
       coalesce(revenue_min, 0) AS revenue_min,
       coalesce(revenue_max, 0) AS revenue_max,
       coalesce(avg_ticket, 0) AS avg_ticket,
       if(paid_count = 0, 0, n.discount_total) AS discount_total,
       partner_amount, partner_count, partner_customers,
       coalesce(partner_avg, 0) AS partner_avg,
       other_amount, other_count, drinks, f.food_kg, desserts, candy, t.open_tabs,
       coalesce(projected_revenue, 0) AS projected_revenue,
       food_per_person, food_kg_avg, food_per_person_avg,
       (coalesce(earlier_net, 0) + coalesce(gross_sales, 0) - n.discount_total)::DECIMAL(19, 4) AS month_total
FROM tickets_so_far t
JOIN net_revenue n USING (store_id, as_of)
JOIN discount_breakdown USING (store_id, as_of)
JOIN category_quantities USING (store_id, as_of)
JOIN baseline_before b USING (store_id, as_of)
JOIN baseline_after USING (store_id, as_of)
JOIN revenue_baseline USING (store_id, as_of)
JOIN partner_baseline USING (store_id, as_of)
JOIN pace_vs_baseline USING (store_id, as_of)
JOIN revenue_projection USING (store_id, as_of)
JOIN food_vs_baseline f USING (store_id, as_of)
LEFT JOIN (
    SELECT i.store_id, i.as_of, sum(day_net) AS earlier_net
    FROM instants i
    JOIN month_to_date m
        ON m.store_id = i.store_id
        AND m.business_date >= date_trunc('month', i.as_of) AND m.business_date < i.as_of::DATE
    GROUP BY ALL
) USING (store_id, as_of)
