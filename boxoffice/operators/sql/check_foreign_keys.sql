SELECT 'app_events' AS table_name, c.id AS row_id, 'organizer_id' AS column_name, c.organizer_id AS value
FROM app_events c WHERE c.organizer_id IS NOT NULL AND c.organizer_id NOT IN (SELECT id FROM app_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'bookings' AS table_name, c.id AS row_id, 'user_id' AS column_name, c.user_id AS value
FROM bookings c WHERE c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT id FROM app_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'tickets' AS table_name, c.id AS row_id, 'user_id' AS column_name, c.user_id AS value
FROM tickets c WHERE c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT id FROM app_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'coupons' AS table_name, c.id AS row_id, 'created_by' AS column_name, c.created_by AS value
FROM coupons c WHERE c.created_by IS NOT NULL AND c.created_by NOT IN (SELECT id FROM app_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'reviews' AS table_name, c.id AS row_id, 'user_id' AS column_name, c.user_id AS value
FROM reviews c WHERE c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT id FROM app_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'notifications' AS table_name, c.id AS row_id, 'user_id' AS column_name, c.user_id AS value
FROM notifications c WHERE c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT id FROM app_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'saved_events' AS table_name, c.id AS row_id, 'user_id' AS column_name, c.user_id AS value
FROM saved_events c WHERE c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT id FROM app_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'ticket_types' AS table_name, c.id AS row_id, 'event_id' AS column_name, c.event_id AS value
FROM ticket_types c WHERE c.event_id IS NOT NULL AND c.event_id NOT IN (SELECT id FROM app_events WHERE id IS NOT NULL)
UNION ALL
SELECT 'bookings' AS table_name, c.id AS row_id, 'event_id' AS column_name, c.event_id AS value
FROM bookings c WHERE c.event_id IS NOT NULL AND c.event_id NOT IN (SELECT id FROM app_events WHERE id IS NOT NULL)
UNION ALL
SELECT 'tickets' AS table_name, c.id AS row_id, 'event_id' AS column_name, c.event_id AS value
FROM tickets c WHERE c.event_id IS NOT NULL AND c.event_id NOT IN (SELECT id FROM app_events WHERE id IS NOT NULL)
UNION ALL
SELECT 'coupons' AS table_name, c.id AS row_id, 'event_id' AS column_name, c.event_id AS value
FROM coupons c WHERE c.event_id IS NOT NULL AND c.event_id NOT IN (SELECT id FROM app_events WHERE id IS NOT NULL)
UNION ALL
SELECT 'reviews' AS table_name, c.id AS row_id, 'event_id' AS column_name, c.event_id AS value
FROM reviews c WHERE c.event_id IS NOT NULL AND c.event_id NOT IN (SELECT id FROM app_events WHERE id IS NOT NULL)
UNION ALL
SELECT 'saved_events' AS table_name, c.id AS row_id, 'event_id' AS column_name, c.event_id AS value
FROM saved_events c WHERE c.event_id IS NOT NULL AND c.event_id NOT IN (SELECT id FROM app_events WHERE id IS NOT NULL)
UNION ALL
SELECT 'tickets' AS table_name, c.id AS row_id, 'booking_id' AS column_name, c.booking_id AS value
FROM tickets c WHERE c.booking_id IS NOT NULL AND c.booking_id NOT IN (SELECT id FROM bookings WHERE id IS NOT NULL)
UNION ALL
SELECT 'booking_items' AS table_name, c.id AS row_id, 'booking_id' AS column_name, c.booking_id AS value
FROM booking_items c WHERE c.booking_id IS NOT NULL AND c.booking_id NOT IN (SELECT id FROM bookings WHERE id IS NOT NULL)
UNION ALL
SELECT 'tickets' AS table_name, c.id AS row_id, 'ticket_type_id' AS column_name, c.ticket_type_id AS value
FROM tickets c WHERE c.ticket_type_id IS NOT NULL AND c.ticket_type_id NOT IN (SELECT id FROM ticket_types WHERE id IS NOT NULL)
UNION ALL
SELECT 'booking_items' AS table_name, c.id AS row_id, 'ticket_type_id' AS column_name, c.ticket_type_id AS value
FROM booking_items c WHERE c.ticket_type_id IS NOT NULL AND c.ticket_type_id NOT IN (SELECT id FROM ticket_types WHERE id IS NOT NULL)
