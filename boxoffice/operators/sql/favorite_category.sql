WITH c AS (
  SELECT b.user_id, e.category, COUNT(*) AS n
  FROM bookings b JOIN app_events e ON e.id = b.event_id WHERE b.status IN ('confirmed', 'completed')
  GROUP BY 1, 2
), best AS (
  SELECT user_id, category,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY n DESC, category) AS rn
  FROM c
)
SELECT u.id AS user_id, COALESCE(best.category, 'None yet') AS favorite_category
FROM app_users u LEFT JOIN best ON best.user_id = u.id AND best.rn = 1
