SELECT 'booking' AS source, b.id AS source_id, b.user_id, 'booking' AS type, 'Booking Confirmed!' AS title,
       '🎟️ Booking Confirmed! ' || e.title || ' — Ref: ' || b.booking_ref AS message, FALSE AS is_read
FROM bookings b JOIN app_events e ON e.id = b.event_id WHERE b.status = 'confirmed'
UNION ALL
SELECT 'booking', b.id, b.user_id, 'refund', 'Booking Cancelled', '🔄 Booking Cancelled & Refunded — ' || b.booking_ref, FALSE
FROM bookings b WHERE b.status = 'cancelled'
UNION ALL
SELECT 'user', u.id, u.id, 'system', 'Welcome to SHOWPASS!', '🎉 Welcome to SHOWPASS! Your account is ready.', FALSE
FROM app_users u
