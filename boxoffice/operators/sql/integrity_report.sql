WITH findings AS (
SELECT 'app_users' AS table_name, id AS row_id, 'not_null' AS rule FROM app_users WHERE email IS NULL
UNION ALL
SELECT 'app_users' AS table_name, id AS row_id, 'not_null' AS rule FROM app_users WHERE full_name IS NULL
UNION ALL
SELECT 'app_users' AS table_name, id AS row_id, 'not_null' AS rule FROM app_users WHERE id IS NULL
UNION ALL
SELECT 'app_users', id, 'domain' FROM app_users WHERE role IS NOT NULL AND role NOT IN ('admin', 'organizer', 'attendee')
UNION ALL
SELECT 'app_users', id, 'max_length' FROM app_users WHERE length(full_name) > 100
UNION ALL
SELECT 'app_users', id, 'max_length' FROM app_users WHERE length(email) > 150
UNION ALL
SELECT 'app_users', id, 'max_length' FROM app_users WHERE length(phone) > 20
UNION ALL
SELECT 'app_users', id, 'max_length' FROM app_users WHERE length(avatar_url) > 255
UNION ALL
SELECT 'app_users', id, 'max_length' FROM app_users WHERE length(organization_name) > 150
UNION ALL
SELECT 'app_users', id, 'max_length' FROM app_users WHERE length(organization_logo) > 255
UNION ALL
SELECT 'app_users', id, 'unique' FROM app_users WHERE CAST(id AS VARCHAR) IN (SELECT CAST(id AS VARCHAR) FROM app_users WHERE CAST(id AS VARCHAR) IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING COUNT(*) > 1)
UNION ALL
SELECT 'app_users', id, 'unique' FROM app_users WHERE lower(email) IN (SELECT lower(email) FROM app_users WHERE lower(email) IS NOT NULL GROUP BY lower(email) HAVING COUNT(*) > 1)
UNION ALL
SELECT 'app_events' AS table_name, id AS row_id, 'not_null' AS rule FROM app_events WHERE category IS NULL
UNION ALL
SELECT 'app_events' AS table_name, id AS row_id, 'not_null' AS rule FROM app_events WHERE description IS NULL
UNION ALL
SELECT 'app_events' AS table_name, id AS row_id, 'not_null' AS rule FROM app_events WHERE end_datetime IS NULL
UNION ALL
SELECT 'app_events' AS table_name, id AS row_id, 'not_null' AS rule FROM app_events WHERE id IS NULL
UNION ALL
SELECT 'app_events' AS table_name, id AS row_id, 'not_null' AS rule FROM app_events WHERE organizer_id IS NULL
UNION ALL
SELECT 'app_events' AS table_name, id AS row_id, 'not_null' AS rule FROM app_events WHERE slug IS NULL
UNION ALL
SELECT 'app_events' AS table_name, id AS row_id, 'not_null' AS rule FROM app_events WHERE start_datetime IS NULL
UNION ALL
SELECT 'app_events' AS table_name, id AS row_id, 'not_null' AS rule FROM app_events WHERE title IS NULL
UNION ALL
SELECT 'app_events', id, 'domain' FROM app_events WHERE category IS NOT NULL AND category NOT IN ('concert', 'conference', 'workshop', 'sports', 'festival', 'networking', 'webinar', 'exhibition', 'comedy', 'other')
UNION ALL
SELECT 'app_events', id, 'domain' FROM app_events WHERE format IS NOT NULL AND format NOT IN ('in-person', 'virtual', 'hybrid')
UNION ALL
SELECT 'app_events', id, 'domain' FROM app_events WHERE status IS NOT NULL AND status NOT IN ('draft', 'published', 'cancelled', 'completed')
UNION ALL
SELECT 'app_events', id, 'max_length' FROM app_events WHERE length(slug) > 250
UNION ALL
SELECT 'app_events', id, 'max_length' FROM app_events WHERE length(title) > 200
UNION ALL
SELECT 'app_events', id, 'max_length' FROM app_events WHERE length(tagline) > 300
UNION ALL
SELECT 'app_events', id, 'max_length' FROM app_events WHERE length(banner_url) > 255
UNION ALL
SELECT 'app_events', id, 'max_length' FROM app_events WHERE length(venue_name) > 200
UNION ALL
SELECT 'app_events', id, 'max_length' FROM app_events WHERE length(venue_city) > 100
UNION ALL
SELECT 'app_events', id, 'max_length' FROM app_events WHERE length(virtual_link) > 500
UNION ALL
SELECT 'app_events', id, 'max_length' FROM app_events WHERE length(tags) > 500
UNION ALL
SELECT 'app_events', id, 'unique' FROM app_events WHERE CAST(id AS VARCHAR) IN (SELECT CAST(id AS VARCHAR) FROM app_events WHERE CAST(id AS VARCHAR) IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING COUNT(*) > 1)
UNION ALL
SELECT 'app_events', id, 'unique' FROM app_events WHERE lower(slug) IN (SELECT lower(slug) FROM app_events WHERE lower(slug) IS NOT NULL GROUP BY lower(slug) HAVING COUNT(*) > 1)
UNION ALL
SELECT 'ticket_types' AS table_name, id AS row_id, 'not_null' AS rule FROM ticket_types WHERE event_id IS NULL
UNION ALL
SELECT 'ticket_types' AS table_name, id AS row_id, 'not_null' AS rule FROM ticket_types WHERE id IS NULL
UNION ALL
SELECT 'ticket_types' AS table_name, id AS row_id, 'not_null' AS rule FROM ticket_types WHERE name IS NULL
UNION ALL
SELECT 'ticket_types' AS table_name, id AS row_id, 'not_null' AS rule FROM ticket_types WHERE price IS NULL
UNION ALL
SELECT 'ticket_types' AS table_name, id AS row_id, 'not_null' AS rule FROM ticket_types WHERE total_quantity IS NULL
UNION ALL
SELECT 'ticket_types', id, 'max_length' FROM ticket_types WHERE length(name) > 100
UNION ALL
SELECT 'ticket_types', id, 'max_length' FROM ticket_types WHERE length(color) > 20
UNION ALL
SELECT 'ticket_types', id, 'unique' FROM ticket_types WHERE CAST(id AS VARCHAR) IN (SELECT CAST(id AS VARCHAR) FROM ticket_types WHERE CAST(id AS VARCHAR) IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING COUNT(*) > 1)
UNION ALL
SELECT 'bookings' AS table_name, id AS row_id, 'not_null' AS rule FROM bookings WHERE booking_ref IS NULL
UNION ALL
SELECT 'bookings' AS table_name, id AS row_id, 'not_null' AS rule FROM bookings WHERE event_id IS NULL
UNION ALL
SELECT 'bookings' AS table_name, id AS row_id, 'not_null' AS rule FROM bookings WHERE id IS NULL
UNION ALL
SELECT 'bookings' AS table_name, id AS row_id, 'not_null' AS rule FROM bookings WHERE total_amount IS NULL
UNION ALL
SELECT 'bookings' AS table_name, id AS row_id, 'not_null' AS rule FROM bookings WHERE user_id IS NULL
UNION ALL
SELECT 'bookings', id, 'domain' FROM bookings WHERE status IS NOT NULL AND status NOT IN ('pending', 'confirmed', 'cancelled', 'refund_requested', 'refunded')
UNION ALL
SELECT 'bookings', id, 'domain' FROM bookings WHERE payment_method IS NOT NULL AND payment_method NOT IN ('card', 'upi', 'wallet', 'free')
UNION ALL
SELECT 'bookings', id, 'domain' FROM bookings WHERE payment_status IS NOT NULL AND payment_status NOT IN ('pending', 'paid', 'failed', 'refunded')
UNION ALL
SELECT 'bookings', id, 'max_length' FROM bookings WHERE length(booking_ref) > 20
UNION ALL
SELECT 'bookings', id, 'max_length' FROM bookings WHERE length(coupon_code) > 50
UNION ALL
SELECT 'bookings', id, 'unique' FROM bookings WHERE CAST(id AS VARCHAR) IN (SELECT CAST(id AS VARCHAR) FROM bookings WHERE CAST(id AS VARCHAR) IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING COUNT(*) > 1)
UNION ALL
SELECT 'bookings', id, 'unique' FROM bookings WHERE lower(booking_ref) IN (SELECT lower(booking_ref) FROM bookings WHERE lower(booking_ref) IS NOT NULL GROUP BY lower(booking_ref) HAVING COUNT(*) > 1)
UNION ALL
SELECT 'booking_items' AS table_name, id AS row_id, 'not_null' AS rule FROM booking_items WHERE booking_id IS NULL
UNION ALL
SELECT 'booking_items' AS table_name, id AS row_id, 'not_null' AS rule FROM booking_items WHERE id IS NULL
UNION ALL
SELECT 'booking_items' AS table_name, id AS row_id, 'not_null' AS rule FROM booking_items WHERE quantity IS NULL
UNION ALL
SELECT 'booking_items' AS table_name, id AS row_id, 'not_null' AS rule FROM booking_items WHERE subtotal IS NULL
UNION ALL
SELECT 'booking_items' AS table_name, id AS row_id, 'not_null' AS rule FROM booking_items WHERE ticket_type_id IS NULL
UNION ALL
SELECT 'booking_items' AS table_name, id AS row_id, 'not_null' AS rule FROM booking_items WHERE unit_price IS NULL
UNION ALL
SELECT 'booking_items', id, 'unique' FROM booking_items WHERE CAST(id AS VARCHAR) IN (SELECT CAST(id AS VARCHAR) FROM booking_items WHERE CAST(id AS VARCHAR) IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING COUNT(*) > 1)
UNION ALL
SELECT 'tickets' AS table_name, id AS row_id, 'not_null' AS rule FROM tickets WHERE attendee_email IS NULL
UNION ALL
SELECT 'tickets' AS table_name, id AS row_id, 'not_null' AS rule FROM tickets WHERE attendee_name IS NULL
UNION ALL
SELECT 'tickets' AS table_name, id AS row_id, 'not_null' AS rule FROM tickets WHERE booking_id IS NULL
UNION ALL
SELECT 'tickets' AS table_name, id AS row_id, 'not_null' AS rule FROM tickets WHERE event_id IS NULL
UNION ALL
SELECT 'tickets' AS table_name, id AS row_id, 'not_null' AS rule FROM tickets WHERE id IS NULL
UNION ALL
SELECT 'tickets' AS table_name, id AS row_id, 'not_null' AS rule FROM tickets WHERE ticket_code IS NULL
UNION ALL
SELECT 'tickets' AS table_name, id AS row_id, 'not_null' AS rule FROM tickets WHERE ticket_type_id IS NULL
UNION ALL
SELECT 'tickets' AS table_name, id AS row_id, 'not_null' AS rule FROM tickets WHERE user_id IS NULL
UNION ALL
SELECT 'tickets', id, 'domain' FROM tickets WHERE status IS NOT NULL AND status NOT IN ('active', 'used', 'cancelled', 'transferred')
UNION ALL
SELECT 'tickets', id, 'max_length' FROM tickets WHERE length(ticket_code) > 50
UNION ALL
SELECT 'tickets', id, 'max_length' FROM tickets WHERE length(attendee_name) > 100
UNION ALL
SELECT 'tickets', id, 'max_length' FROM tickets WHERE length(attendee_email) > 150
UNION ALL
SELECT 'tickets', id, 'max_length' FROM tickets WHERE length(qr_code_url) > 500
UNION ALL
SELECT 'tickets', id, 'max_length' FROM tickets WHERE length(seat_number) > 20
UNION ALL
SELECT 'tickets', id, 'unique' FROM tickets WHERE CAST(id AS VARCHAR) IN (SELECT CAST(id AS VARCHAR) FROM tickets WHERE CAST(id AS VARCHAR) IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING COUNT(*) > 1)
UNION ALL
SELECT 'tickets', id, 'unique' FROM tickets WHERE lower(ticket_code) IN (SELECT lower(ticket_code) FROM tickets WHERE lower(ticket_code) IS NOT NULL GROUP BY lower(ticket_code) HAVING COUNT(*) > 1)
UNION ALL
SELECT 'coupons' AS table_name, id AS row_id, 'not_null' AS rule FROM coupons WHERE code IS NULL
UNION ALL
SELECT 'coupons' AS table_name, id AS row_id, 'not_null' AS rule FROM coupons WHERE created_by IS NULL
UNION ALL
SELECT 'coupons' AS table_name, id AS row_id, 'not_null' AS rule FROM coupons WHERE discount_type IS NULL
UNION ALL
SELECT 'coupons' AS table_name, id AS row_id, 'not_null' AS rule FROM coupons WHERE discount_value IS NULL
UNION ALL
SELECT 'coupons' AS table_name, id AS row_id, 'not_null' AS rule FROM coupons WHERE id IS NULL
UNION ALL
SELECT 'coupons', id, 'domain' FROM coupons WHERE discount_type IS NOT NULL AND discount_type NOT IN ('percent', 'flat')
UNION ALL
SELECT 'coupons', id, 'max_length' FROM coupons WHERE length(code) > 50
UNION ALL
SELECT 'coupons', id, 'unique' FROM coupons WHERE CAST(id AS VARCHAR) IN (SELECT CAST(id AS VARCHAR) FROM coupons WHERE CAST(id AS VARCHAR) IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING COUNT(*) > 1)
UNION ALL
SELECT 'coupons', id, 'unique' FROM coupons WHERE lower(code) IN (SELECT lower(code) FROM coupons WHERE lower(code) IS NOT NULL GROUP BY lower(code) HAVING COUNT(*) > 1)
UNION ALL
SELECT 'reviews' AS table_name, id AS row_id, 'not_null' AS rule FROM reviews WHERE event_id IS NULL
UNION ALL
SELECT 'reviews' AS table_name, id AS row_id, 'not_null' AS rule FROM reviews WHERE id IS NULL
UNION ALL
SELECT 'reviews' AS table_name, id AS row_id, 'not_null' AS rule FROM reviews WHERE rating IS NULL
UNION ALL
SELECT 'reviews' AS table_name, id AS row_id, 'not_null' AS rule FROM reviews WHERE user_id IS NULL
UNION ALL
SELECT 'reviews', id, 'max_length' FROM reviews WHERE length(title) > 200
UNION ALL
SELECT 'reviews', id, 'range' FROM reviews WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5
UNION ALL
SELECT 'reviews', id, 'unique' FROM reviews WHERE CAST(id AS VARCHAR) IN (SELECT CAST(id AS VARCHAR) FROM reviews WHERE CAST(id AS VARCHAR) IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING COUNT(*) > 1)
UNION ALL
SELECT 'reviews', id, 'unique' FROM reviews WHERE CAST(user_id AS VARCHAR) || ':' || CAST(event_id AS VARCHAR) IN (SELECT CAST(user_id AS VARCHAR) || ':' || CAST(event_id AS VARCHAR) FROM reviews WHERE CAST(user_id AS VARCHAR) || ':' || CAST(event_id AS VARCHAR) IS NOT NULL GROUP BY CAST(user_id AS VARCHAR) || ':' || CAST(event_id AS VARCHAR) HAVING COUNT(*) > 1)
UNION ALL
SELECT 'notifications' AS table_name, id AS row_id, 'not_null' AS rule FROM notifications WHERE id IS NULL
UNION ALL
SELECT 'notifications' AS table_name, id AS row_id, 'not_null' AS rule FROM notifications WHERE message IS NULL
UNION ALL
SELECT 'notifications' AS table_name, id AS row_id, 'not_null' AS rule FROM notifications WHERE title IS NULL
UNION ALL
SELECT 'notifications' AS table_name, id AS row_id, 'not_null' AS rule FROM notifications WHERE user_id IS NULL
UNION ALL
SELECT 'notifications', id, 'domain' FROM notifications WHERE type IS NOT NULL AND type NOT IN ('booking', 'event', 'ticket', 'system', 'reminder', 'refund')
UNION ALL
SELECT 'notifications', id, 'max_length' FROM notifications WHERE length(title) > 200
UNION ALL
SELECT 'notifications', id, 'max_length' FROM notifications WHERE length(icon) > 10
UNION ALL
SELECT 'notifications', id, 'max_length' FROM notifications WHERE length(link) > 500
UNION ALL
SELECT 'notifications', id, 'unique' FROM notifications WHERE CAST(id AS VARCHAR) IN (SELECT CAST(id AS VARCHAR) FROM notifications WHERE CAST(id AS VARCHAR) IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING COUNT(*) > 1)
UNION ALL
SELECT 'saved_events' AS table_name, id AS row_id, 'not_null' AS rule FROM saved_events WHERE event_id IS NULL
UNION ALL
SELECT 'saved_events' AS table_name, id AS row_id, 'not_null' AS rule FROM saved_events WHERE id IS NULL
UNION ALL
SELECT 'saved_events' AS table_name, id AS row_id, 'not_null' AS rule FROM saved_events WHERE user_id IS NULL
UNION ALL
SELECT 'saved_events', id, 'unique' FROM saved_events WHERE CAST(id AS VARCHAR) IN (SELECT CAST(id AS VARCHAR) FROM saved_events WHERE CAST(id AS VARCHAR) IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING COUNT(*) > 1)
UNION ALL
SELECT 'saved_events', id, 'unique' FROM saved_events WHERE CAST(user_id AS VARCHAR) || ':' || CAST(event_id AS VARCHAR) IN (SELECT CAST(user_id AS VARCHAR) || ':' || CAST(event_id AS VARCHAR) FROM saved_events WHERE CAST(user_id AS VARCHAR) || ':' || CAST(event_id AS VARCHAR) IS NOT NULL GROUP BY CAST(user_id AS VARCHAR) || ':' || CAST(event_id AS VARCHAR) HAVING COUNT(*) > 1)
UNION ALL
SELECT 'app_events', id, 'foreign_key' FROM app_events WHERE organizer_id IS NOT NULL AND organizer_id NOT IN (SELECT id FROM app_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'bookings', id, 'foreign_key' FROM bookings WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM app_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'tickets', id, 'foreign_key' FROM tickets WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM app_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'coupons', id, 'foreign_key' FROM coupons WHERE created_by IS NOT NULL AND created_by NOT IN (SELECT id FROM app_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'reviews', id, 'foreign_key' FROM reviews WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM app_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'notifications', id, 'foreign_key' FROM notifications WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM app_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'saved_events', id, 'foreign_key' FROM saved_events WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM app_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'ticket_types', id, 'foreign_key' FROM ticket_types WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT id FROM app_events WHERE id IS NOT NULL)
UNION ALL
SELECT 'bookings', id, 'foreign_key' FROM bookings WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT id FROM app_events WHERE id IS NOT NULL)
UNION ALL
SELECT 'tickets', id, 'foreign_key' FROM tickets WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT id FROM app_events WHERE id IS NOT NULL)
UNION ALL
SELECT 'coupons', id, 'foreign_key' FROM coupons WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT id FROM app_events WHERE id IS NOT NULL)
UNION ALL
SELECT 'reviews', id, 'foreign_key' FROM reviews WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT id FROM app_events WHERE id IS NOT NULL)
UNION ALL
SELECT 'saved_events', id, 'foreign_key' FROM saved_events WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT id FROM app_events WHERE id IS NOT NULL)
UNION ALL
SELECT 'tickets', id, 'foreign_key' FROM tickets WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT id FROM bookings WHERE id IS NOT NULL)
UNION ALL
SELECT 'booking_items', id, 'foreign_key' FROM booking_items WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT id FROM bookings WHERE id IS NOT NULL)
UNION ALL
SELECT 'tickets', id, 'foreign_key' FROM tickets WHERE ticket_type_id IS NOT NULL AND ticket_type_id NOT IN (SELECT id FROM ticket_types WHERE id IS NOT NULL)
UNION ALL
SELECT 'booking_items', id, 'foreign_key' FROM booking_items WHERE ticket_type_id IS NOT NULL AND ticket_type_id NOT IN (SELECT id FROM ticket_types WHERE id IS NOT NULL)
)
SELECT table_name, rule, COUNT(*) AS violations, COUNT(DISTINCT row_id) AS bad_rows FROM findings GROUP BY 1, 2
