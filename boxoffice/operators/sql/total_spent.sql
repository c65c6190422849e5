SELECT u.id AS user_id,
       COALESCE((SELECT SUM(b.total_amount) FROM bookings b WHERE b.user_id = u.id AND b.status IN ('confirmed', 'completed')), 0) AS total_spent
FROM app_users u
