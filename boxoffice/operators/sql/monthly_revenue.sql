SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, SUM(total_amount) AS revenue
FROM bookings
WHERE status IN ('confirmed', 'completed') AND created_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00'
GROUP BY 1
