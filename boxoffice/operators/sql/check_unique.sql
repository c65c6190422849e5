SELECT 'app_users' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value, COUNT(*) AS n
FROM app_users WHERE CAST(id AS VARCHAR) IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING COUNT(*) > 1
UNION ALL
SELECT 'app_users' AS table_name, 'email' AS key_name, lower(email) AS key_value, COUNT(*) AS n
FROM app_users WHERE lower(email) IS NOT NULL GROUP BY lower(email) HAVING COUNT(*) > 1
UNION ALL
SELECT 'app_events' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value, COUNT(*) AS n
FROM app_events WHERE CAST(id AS VARCHAR) IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING COUNT(*) > 1
UNION ALL
SELECT 'app_events' AS table_name, 'slug' AS key_name, lower(slug) AS key_value, COUNT(*) AS n
FROM app_events WHERE lower(slug) IS NOT NULL GROUP BY lower(slug) HAVING COUNT(*) > 1
UNION ALL
SELECT 'ticket_types' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value, COUNT(*) AS n
FROM ticket_types WHERE CAST(id AS VARCHAR) IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING COUNT(*) > 1
UNION ALL
SELECT 'bookings' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value, COUNT(*) AS n
FROM bookings WHERE CAST(id AS VARCHAR) IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING COUNT(*) > 1
UNION ALL
SELECT 'bookings' AS table_name, 'booking_ref' AS key_name, lower(booking_ref) AS key_value, COUNT(*) AS n
FROM bookings WHERE lower(booking_ref) IS NOT NULL GROUP BY lower(booking_ref) HAVING COUNT(*) > 1
UNION ALL
SELECT 'booking_items' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value, COUNT(*) AS n
FROM booking_items WHERE CAST(id AS VARCHAR) IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING COUNT(*) > 1
UNION ALL
SELECT 'tickets' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value, COUNT(*) AS n
FROM tickets WHERE CAST(id AS VARCHAR) IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING COUNT(*) > 1
UNION ALL
SELECT 'tickets' AS table_name, 'ticket_code' AS key_name, lower(ticket_code) AS key_value, COUNT(*) AS n
FROM tickets WHERE lower(ticket_code) IS NOT NULL GROUP BY lower(ticket_code) HAVING COUNT(*) > 1
UNION ALL
SELECT 'coupons' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value, COUNT(*) AS n
FROM coupons WHERE CAST(id AS VARCHAR) IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING COUNT(*) > 1
UNION ALL
SELECT 'coupons' AS table_name, 'code' AS key_name, lower(code) AS key_value, COUNT(*) AS n
FROM coupons WHERE lower(code) IS NOT NULL GROUP BY lower(code) HAVING COUNT(*) > 1
UNION ALL
SELECT 'reviews' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value, COUNT(*) AS n
FROM reviews WHERE CAST(id AS VARCHAR) IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING COUNT(*) > 1
UNION ALL
SELECT 'reviews' AS table_name, 'user_id,event_id' AS key_name, CAST(user_id AS VARCHAR) || ':' || CAST(event_id AS VARCHAR) AS key_value, COUNT(*) AS n
FROM reviews WHERE CAST(user_id AS VARCHAR) || ':' || CAST(event_id AS VARCHAR) IS NOT NULL GROUP BY CAST(user_id AS VARCHAR) || ':' || CAST(event_id AS VARCHAR) HAVING COUNT(*) > 1
UNION ALL
SELECT 'notifications' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value, COUNT(*) AS n
FROM notifications WHERE CAST(id AS VARCHAR) IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING COUNT(*) > 1
UNION ALL
SELECT 'saved_events' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value, COUNT(*) AS n
FROM saved_events WHERE CAST(id AS VARCHAR) IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING COUNT(*) > 1
UNION ALL
SELECT 'saved_events' AS table_name, 'user_id,event_id' AS key_name, CAST(user_id AS VARCHAR) || ':' || CAST(event_id AS VARCHAR) AS key_value, COUNT(*) AS n
FROM saved_events WHERE CAST(user_id AS VARCHAR) || ':' || CAST(event_id AS VARCHAR) IS NOT NULL GROUP BY CAST(user_id AS VARCHAR) || ':' || CAST(event_id AS VARCHAR) HAVING COUNT(*) > 1
