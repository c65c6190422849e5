WITH s AS (
  SELECT e.organizer_id, COUNT(*) AS n
  FROM tickets t JOIN app_events e ON e.id = t.event_id WHERE t.status IN ('active', 'used')
  GROUP BY e.organizer_id
)
SELECT u.id AS organizer_id, COALESCE(s.n, 0) AS total_attendees
FROM app_users u LEFT JOIN s ON s.organizer_id = u.id WHERE u.role IN ('organizer', 'admin')
