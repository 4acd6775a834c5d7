-- The revenue baseline with discounts cut at the same time as sales.
-- uses: aligned_daily_net_revenue AS daily_net_revenue, revenue_baseline
SELECT * FROM revenue_baseline
