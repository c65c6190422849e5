SELECT 'app_users' AS table_name, id AS row_id, 'email' AS column_name, 'not_null' AS rule FROM app_users WHERE email IS NULL
UNION ALL
SELECT 'app_users' AS table_name, id AS row_id, 'full_name' AS column_name, 'not_null' AS rule FROM app_users WHERE full_name IS NULL
UNION ALL
SELECT 'app_users' AS table_name, id AS row_id, 'id' AS column_name, 'not_null' AS rule FROM app_users WHERE id IS NULL
UNION ALL
SELECT 'app_users', id, 'role', 'domain' FROM app_users WHERE role IS NOT NULL AND role NOT IN ('admin', 'organizer', 'attendee')
UNION ALL
SELECT 'app_users', id, 'full_name', 'max_length' FROM app_users WHERE length(full_name) > 100
UNION ALL
SELECT 'app_users', id, 'email', 'max_length' FROM app_users WHERE length(email) > 150
UNION ALL
SELECT 'app_users', id, 'phone', 'max_length' FROM app_users WHERE length(phone) > 20
UNION ALL
SELECT 'app_users', id, 'avatar_url', 'max_length' FROM app_users WHERE length(avatar_url) > 255
UNION ALL
SELECT 'app_users', id, 'organization_name', 'max_length' FROM app_users WHERE length(organization_name) > 150
UNION ALL
SELECT 'app_users', id, 'organization_logo', 'max_length' FROM app_users WHERE length(organization_logo) > 255
UNION ALL
SELECT 'app_events' AS table_name, id AS row_id, 'category' AS column_name, 'not_null' AS rule FROM app_events WHERE category IS NULL
UNION ALL
SELECT 'app_events' AS table_name, id AS row_id, 'description' AS column_name, 'not_null' AS rule FROM app_events WHERE description IS NULL
UNION ALL
SELECT 'app_events' AS table_name, id AS row_id, 'end_datetime' AS column_name, 'not_null' AS rule FROM app_events WHERE end_datetime IS NULL
UNION ALL
SELECT 'app_events' AS table_name, id AS row_id, 'id' AS column_name, 'not_null' AS rule FROM app_events WHERE id IS NULL
UNION ALL
SELECT 'app_events' AS table_name, id AS row_id, 'organizer_id' AS column_name, 'not_null' AS rule FROM app_events WHERE organizer_id IS NULL
UNION ALL
SELECT 'app_events' AS table_name, id AS row_id, 'slug' AS column_name, 'not_null' AS rule FROM app_events WHERE slug IS NULL
UNION ALL
SELECT 'app_events' AS table_name, id AS row_id, 'start_datetime' AS column_name, 'not_null' AS rule FROM app_events WHERE start_datetime IS NULL
UNION ALL
SELECT 'app_events' AS table_name, id AS row_id, 'title' AS column_name, 'not_null' AS rule FROM app_events WHERE title IS NULL
UNION ALL
SELECT 'app_events', id, 'category', 'domain' FROM app_events WHERE category IS NOT NULL AND category NOT IN ('concert', 'conference', 'workshop', 'sports', 'festival', 'networking', 'webinar', 'exhibition', 'comedy', 'other')
UNION ALL
SELECT 'app_events', id, 'format', 'domain' FROM app_events WHERE format IS NOT NULL AND format NOT IN ('in-person', 'virtual', 'hybrid')
UNION ALL
SELECT 'app_events', id, 'status', 'domain' FROM app_events WHERE status IS NOT NULL AND status NOT IN ('draft', 'published', 'cancelled', 'completed')
UNION ALL
SELECT 'app_events', id, 'slug', 'max_length' FROM app_events WHERE length(slug) > 250
UNION ALL
SELECT 'app_events', id, 'title', 'max_length' FROM app_events WHERE length(title) > 200
UNION ALL
SELECT 'app_events', id, 'tagline', 'max_length' FROM app_events WHERE length(tagline) > 300
UNION ALL
SELECT 'app_events', id, 'banner_url', 'max_length' FROM app_events WHERE length(banner_url) > 255
UNION ALL
SELECT 'app_events', id, 'venue_name', 'max_length' FROM app_events WHERE length(venue_name) > 200
UNION ALL
SELECT 'app_events', id, 'venue_city', 'max_length' FROM app_events WHERE length(venue_city) > 100
UNION ALL
SELECT 'app_events', id, 'virtual_link', 'max_length' FROM app_events WHERE length(virtual_link) > 500
UNION ALL
SELECT 'app_events', id, 'tags', 'max_length' FROM app_events WHERE length(tags) > 500
UNION ALL
SELECT 'ticket_types' AS table_name, id AS row_id, 'event_id' AS column_name, 'not_null' AS rule FROM ticket_types WHERE event_id IS NULL
UNION ALL
SELECT 'ticket_types' AS table_name, id AS row_id, 'id' AS column_name, 'not_null' AS rule FROM ticket_types WHERE id IS NULL
UNION ALL
SELECT 'ticket_types' AS table_name, id AS row_id, 'name' AS column_name, 'not_null' AS rule FROM ticket_types WHERE name IS NULL
UNION ALL
SELECT 'ticket_types' AS table_name, id AS row_id, 'price' AS column_name, 'not_null' AS rule FROM ticket_types WHERE price IS NULL
UNION ALL
SELECT 'ticket_types' AS table_name, id AS row_id, 'total_quantity' AS column_name, 'not_null' AS rule FROM ticket_types WHERE total_quantity IS NULL
UNION ALL
SELECT 'ticket_types', id, 'name', 'max_length' FROM ticket_types WHERE length(name) > 100
UNION ALL
SELECT 'ticket_types', id, 'color', 'max_length' FROM ticket_types WHERE length(color) > 20
UNION ALL
SELECT 'bookings' AS table_name, id AS row_id, 'booking_ref' AS column_name, 'not_null' AS rule FROM bookings WHERE booking_ref IS NULL
UNION ALL
SELECT 'bookings' AS table_name, id AS row_id, 'event_id' AS column_name, 'not_null' AS rule FROM bookings WHERE event_id IS NULL
UNION ALL
SELECT 'bookings' AS table_name, id AS row_id, 'id' AS column_name, 'not_null' AS rule FROM bookings WHERE id IS NULL
UNION ALL
SELECT 'bookings' AS table_name, id AS row_id, 'total_amount' AS column_name, 'not_null' AS rule FROM bookings WHERE total_amount IS NULL
UNION ALL
SELECT 'bookings' AS table_name, id AS row_id, 'user_id' AS column_name, 'not_null' AS rule FROM bookings WHERE user_id IS NULL
UNION ALL
SELECT 'bookings', id, 'status', 'domain' FROM bookings WHERE status IS NOT NULL AND status NOT IN ('pending', 'confirmed', 'cancelled', 'refund_requested', 'refunded')
UNION ALL
SELECT 'bookings', id, 'payment_method', 'domain' FROM bookings WHERE payment_method IS NOT NULL AND payment_method NOT IN ('card', 'upi', 'wallet', 'free')
UNION ALL
SELECT 'bookings', id, 'payment_status', 'domain' FROM bookings WHERE payment_status IS NOT NULL AND payment_status NOT IN ('pending', 'paid', 'failed', 'refunded')
UNION ALL
SELECT 'bookings', id, 'booking_ref', 'max_length' FROM bookings WHERE length(booking_ref) > 20
UNION ALL
SELECT 'bookings', id, 'coupon_code', 'max_length' FROM bookings WHERE length(coupon_code) > 50
UNION ALL
SELECT 'booking_items' AS table_name, id AS row_id, 'booking_id' AS column_name, 'not_null' AS rule FROM booking_items WHERE booking_id IS NULL
UNION ALL
SELECT 'booking_items' AS table_name, id AS row_id, 'id' AS column_name, 'not_null' AS rule FROM booking_items WHERE id IS NULL
UNION ALL
SELECT 'booking_items' AS table_name, id AS row_id, 'quantity' AS column_name, 'not_null' AS rule FROM booking_items WHERE quantity IS NULL
UNION ALL
SELECT 'booking_items' AS table_name, id AS row_id, 'subtotal' AS column_name, 'not_null' AS rule FROM booking_items WHERE subtotal IS NULL
UNION ALL
SELECT 'booking_items' AS table_name, id AS row_id, 'ticket_type_id' AS column_name, 'not_null' AS rule FROM booking_items WHERE ticket_type_id IS NULL
UNION ALL
SELECT 'booking_items' AS table_name, id AS row_id, 'unit_price' AS column_name, 'not_null' AS rule FROM booking_items WHERE unit_price IS NULL
UNION ALL
SELECT 'tickets' AS table_name, id AS row_id, 'attendee_email' AS column_name, 'not_null' AS rule FROM tickets WHERE attendee_email IS NULL
UNION ALL
SELECT 'tickets' AS table_name, id AS row_id, 'attendee_name' AS column_name, 'not_null' AS rule FROM tickets WHERE attendee_name IS NULL
UNION ALL
SELECT 'tickets' AS table_name, id AS row_id, 'booking_id' AS column_name, 'not_null' AS rule FROM tickets WHERE booking_id IS NULL
UNION ALL
SELECT 'tickets' AS table_name, id AS row_id, 'event_id' AS column_name, 'not_null' AS rule FROM tickets WHERE event_id IS NULL
UNION ALL
SELECT 'tickets' AS table_name, id AS row_id, 'id' AS column_name, 'not_null' AS rule FROM tickets WHERE id IS NULL
UNION ALL
SELECT 'tickets' AS table_name, id AS row_id, 'ticket_code' AS column_name, 'not_null' AS rule FROM tickets WHERE ticket_code IS NULL
UNION ALL
SELECT 'tickets' AS table_name, id AS row_id, 'ticket_type_id' AS column_name, 'not_null' AS rule FROM tickets WHERE ticket_type_id IS NULL
UNION ALL
SELECT 'tickets' AS table_name, id AS row_id, 'user_id' AS column_name, 'not_null' AS rule FROM tickets WHERE user_id IS NULL
UNION ALL
SELECT 'tickets', id, 'status', 'domain' FROM tickets WHERE status IS NOT NULL AND status NOT IN ('active', 'used', 'cancelled', 'transferred')
UNION ALL
SELECT 'tickets', id, 'ticket_code', 'max_length' FROM tickets WHERE length(ticket_code) > 50
UNION ALL
SELECT 'tickets', id, 'attendee_name', 'max_length' FROM tickets WHERE length(attendee_name) > 100
UNION ALL
SELECT 'tickets', id, 'attendee_email', 'max_length' FROM tickets WHERE length(attendee_email) > 150
UNION ALL
SELECT 'tickets', id, 'qr_code_url', 'max_length' FROM tickets WHERE length(qr_code_url) > 500
UNION ALL
SELECT 'tickets', id, 'seat_number', 'max_length' FROM tickets WHERE length(seat_number) > 20
UNION ALL
SELECT 'coupons' AS table_name, id AS row_id, 'code' AS column_name, 'not_null' AS rule FROM coupons WHERE code IS NULL
UNION ALL
SELECT 'coupons' AS table_name, id AS row_id, 'created_by' AS column_name, 'not_null' AS rule FROM coupons WHERE created_by IS NULL
UNION ALL
SELECT 'coupons' AS table_name, id AS row_id, 'discount_type' AS column_name, 'not_null' AS rule FROM coupons WHERE discount_type IS NULL
UNION ALL
SELECT 'coupons' AS table_name, id AS row_id, 'discount_value' AS column_name, 'not_null' AS rule FROM coupons WHERE discount_value IS NULL
UNION ALL
SELECT 'coupons' AS table_name, id AS row_id, 'id' AS column_name, 'not_null' AS rule FROM coupons WHERE id IS NULL
UNION ALL
SELECT 'coupons', id, 'discount_type', 'domain' FROM coupons WHERE discount_type IS NOT NULL AND discount_type NOT IN ('percent', 'flat')
UNION ALL
SELECT 'coupons', id, 'code', 'max_length' FROM coupons WHERE length(code) > 50
UNION ALL
SELECT 'reviews' AS table_name, id AS row_id, 'event_id' AS column_name, 'not_null' AS rule FROM reviews WHERE event_id IS NULL
UNION ALL
SELECT 'reviews' AS table_name, id AS row_id, 'id' AS column_name, 'not_null' AS rule FROM reviews WHERE id IS NULL
UNION ALL
SELECT 'reviews' AS table_name, id AS row_id, 'rating' AS column_name, 'not_null' AS rule FROM reviews WHERE rating IS NULL
UNION ALL
SELECT 'reviews' AS table_name, id AS row_id, 'user_id' AS column_name, 'not_null' AS rule FROM reviews WHERE user_id IS NULL
UNION ALL
SELECT 'reviews', id, 'title', 'max_length' FROM reviews WHERE length(title) > 200
UNION ALL
SELECT 'reviews', id, 'rating', 'range' FROM reviews WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5
UNION ALL
SELECT 'notifications' AS table_name, id AS row_id, 'id' AS column_name, 'not_null' AS rule FROM notifications WHERE id IS NULL
UNION ALL
SELECT 'notifications' AS table_name, id AS row_id, 'message' AS column_name, 'not_null' AS rule FROM notifications WHERE message IS NULL
UNION ALL
SELECT 'notifications' AS table_name, id AS row_id, 'title' AS column_name, 'not_null' AS rule FROM notifications WHERE title IS NULL
UNION ALL
SELECT 'notifications' AS table_name, id AS row_id, 'user_id' AS column_name, 'not_null' AS rule FROM notifications WHERE user_id IS NULL
UNION ALL
SELECT 'notifications', id, 'type', 'domain' FROM notifications WHERE type IS NOT NULL AND type NOT IN ('booking', 'event', 'ticket', 'system', 'reminder', 'refund')
UNION ALL
SELECT 'notifications', id, 'title', 'max_length' FROM notifications WHERE length(title) > 200
UNION ALL
SELECT 'notifications', id, 'icon', 'max_length' FROM notifications WHERE length(icon) > 10
UNION ALL
SELECT 'notifications', id, 'link', 'max_length' FROM notifications WHERE length(link) > 500
UNION ALL
SELECT 'saved_events' AS table_name, id AS row_id, 'event_id' AS column_name, 'not_null' AS rule FROM saved_events WHERE event_id IS NULL
UNION ALL
SELECT 'saved_events' AS table_name, id AS row_id, 'id' AS column_name, 'not_null' AS rule FROM saved_events WHERE id IS NULL
UNION ALL
SELECT 'saved_events' AS table_name, id AS row_id, 'user_id' AS column_name, 'not_null' AS rule FROM saved_events WHERE user_id IS NULL
