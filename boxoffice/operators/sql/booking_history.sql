SELECT b.id AS booking_id, b.user_id, b.booking_ref, b.status, b.total_amount, b.created_at,
       e.title AS event_title, e.start_datetime AS event_date, e.banner_url,
       (SELECT COUNT(*) FROM tickets t WHERE t.booking_id = b.id) AS ticket_count
FROM bookings b JOIN app_events e ON e.id = b.event_id
