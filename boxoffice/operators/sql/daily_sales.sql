SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date, COUNT(*) AS count,
       SUM(total_amount) AS revenue
FROM bookings
WHERE status IN ('confirmed', 'completed') AND created_at >= TIMESTAMPTZ '2026-09-01 00:00:00+00'
GROUP BY 1
