WITH fav AS (
  SELECT user_id, category FROM (
    SELECT b.user_id, e.category, ROW_NUMBER() OVER (PARTITION BY b.user_id ORDER BY COUNT(*) DESC, e.category) AS rn
    FROM bookings b JOIN app_events e ON e.id = b.event_id WHERE b.status IN ('confirmed', 'completed')
    GROUP BY b.user_id, e.category) WHERE rn = 1
)
SELECT u.id AS user_id,
       (SELECT COUNT(DISTINCT t.event_id) FROM tickets t WHERE t.user_id = u.id AND t.status = 'used') AS events_attended,
       (SELECT COUNT(DISTINCT t.event_id) FROM tickets t JOIN app_events e ON e.id = t.event_id
        WHERE t.user_id = u.id AND t.status = 'active'
          AND e.start_datetime > TIMESTAMPTZ '2026-10-01 00:00:00+00') AS upcoming_events,
       COALESCE((SELECT SUM(b.total_amount) FROM bookings b WHERE b.user_id = u.id AND b.status IN ('confirmed', 'completed')), 0) AS total_spent,
       COALESCE(fav.category, 'None yet') AS favorite_category
FROM app_users u LEFT JOIN fav ON fav.user_id = u.id
