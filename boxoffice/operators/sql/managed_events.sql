SELECT e.organizer_id, e.id AS event_id, e.title, e.status, e.created_at,
       (SELECT COUNT(*) FROM ticket_types tt WHERE tt.event_id = e.id AND tt.is_active) AS ticket_types_count,
       COALESCE((SELECT SUM(total_amount) FROM bookings b WHERE b.event_id = e.id AND b.status = 'confirmed'), 0)
         AS total_revenue
FROM app_events e
