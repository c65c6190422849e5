SELECT 'app_users' AS table_name, COUNT(*) AS rows_loaded FROM app_users
UNION ALL
SELECT 'app_events' AS table_name, COUNT(*) AS rows_loaded FROM app_events
UNION ALL
SELECT 'ticket_types' AS table_name, COUNT(*) AS rows_loaded FROM ticket_types
UNION ALL
SELECT 'bookings' AS table_name, COUNT(*) AS rows_loaded FROM bookings
UNION ALL
SELECT 'booking_items' AS table_name, COUNT(*) AS rows_loaded FROM booking_items
UNION ALL
SELECT 'tickets' AS table_name, COUNT(*) AS rows_loaded FROM tickets
UNION ALL
SELECT 'coupons' AS table_name, COUNT(*) AS rows_loaded FROM coupons
UNION ALL
SELECT 'reviews' AS table_name, COUNT(*) AS rows_loaded FROM reviews
UNION ALL
SELECT 'notifications' AS table_name, COUNT(*) AS rows_loaded FROM notifications
UNION ALL
SELECT 'saved_events' AS table_name, COUNT(*) AS rows_loaded FROM saved_events
UNION ALL
SELECT 'booking_requests' AS table_name, COUNT(*) AS rows_loaded FROM booking_requests
UNION ALL
SELECT 'ticket_scans' AS table_name, COUNT(*) AS rows_loaded FROM ticket_scans
