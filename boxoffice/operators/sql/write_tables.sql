SELECT 'app_users' AS table_name, NULL AS month, COUNT(*) AS rows_written FROM app_users
UNION ALL
SELECT 'app_events' AS table_name, NULL AS month, COUNT(*) AS rows_written FROM app_events
UNION ALL
SELECT 'ticket_types' AS table_name, NULL AS month, COUNT(*) AS rows_written FROM ticket_types
UNION ALL
SELECT 'bookings' AS table_name, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, COUNT(*) AS rows_written FROM bookings GROUP BY 2
UNION ALL
SELECT 'booking_items' AS table_name, NULL AS month, COUNT(*) AS rows_written FROM booking_items
UNION ALL
SELECT 'tickets' AS table_name, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, COUNT(*) AS rows_written FROM tickets GROUP BY 2
UNION ALL
SELECT 'coupons' AS table_name, NULL AS month, COUNT(*) AS rows_written FROM coupons
UNION ALL
SELECT 'reviews' AS table_name, NULL AS month, COUNT(*) AS rows_written FROM reviews
UNION ALL
SELECT 'notifications' AS table_name, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, COUNT(*) AS rows_written FROM notifications GROUP BY 2
UNION ALL
SELECT 'saved_events' AS table_name, NULL AS month, COUNT(*) AS rows_written FROM saved_events
