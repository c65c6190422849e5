WITH staff AS (SELECT id AS organizer_id FROM app_users WHERE role IN ('organizer', 'admin')),
s AS (
  SELECT e.organizer_id, CAST(b.created_at AT TIME ZONE 'UTC' AS DATE) AS date, SUM(b.total_amount) AS revenue
  FROM bookings b JOIN app_events e ON e.id = b.event_id
  WHERE b.status IN ('confirmed', 'completed') AND b.created_at >= TIMESTAMPTZ '2026-09-01 00:00:00+00'
  GROUP BY 1, 2
)
SELECT s.* FROM s WHERE s.organizer_id IN (SELECT organizer_id FROM staff)
UNION ALL
SELECT st.organizer_id, CAST(d AS DATE) AS date, 0.00::DECIMAL(20, 2) AS revenue
FROM staff st, generate_series(DATE '2026-09-25', DATE '2026-10-01', INTERVAL 1 DAY) g(d)
WHERE st.organizer_id NOT IN (SELECT organizer_id FROM s)
