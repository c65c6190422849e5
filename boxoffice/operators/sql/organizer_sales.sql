WITH s AS (
  SELECT e.organizer_id, COUNT(*) AS n, SUM(b.total_amount) AS r
  FROM bookings b JOIN app_events e ON e.id = b.event_id WHERE b.status IN ('confirmed', 'completed') GROUP BY e.organizer_id
)
SELECT u.id AS organizer_id, COALESCE(s.n, 0) AS total_bookings, COALESCE(s.r, 0) AS total_revenue
FROM app_users u LEFT JOIN s ON s.organizer_id = u.id WHERE u.role IN ('organizer', 'admin')
