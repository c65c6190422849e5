SELECT e.organizer_id, CAST(b.created_at AT TIME ZONE 'UTC' AS DATE) AS date, COUNT(*) AS count,
       SUM(b.total_amount) AS revenue
FROM bookings b JOIN app_events e ON e.id = b.event_id
WHERE b.status IN ('confirmed', 'completed') AND b.created_at >= TIMESTAMPTZ '2026-09-01 00:00:00+00'
GROUP BY 1, 2
