-- The stores of each day ranked by guests over usual bills at 13:00.
-- uses: hourly_instants AS instants, pace_vs_baseline
SELECT as_of::DATE AS day, store_id, tickets, before_avg,
       ((20000 * tickets + sign(tickets) * before_avg) // (2 * before_avg) * 0.0001)::DECIMAL(19, 4) AS pace,
       rank() OVER (PARTITION BY day ORDER BY pace DESC) AS place,
       count(*) OVER (PARTITION BY day) AS stores
FROM pace_vs_baseline
WHERE hour(as_of) = 13 AND tickets IS NOT NULL AND before_avg IS NOT NULL
