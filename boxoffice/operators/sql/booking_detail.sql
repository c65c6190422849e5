WITH tk AS (
  SELECT t.booking_id,
         list({'ticket_code': t.ticket_code, 'attendee_name': t.attendee_name, 'status': t.status,
               'ticket_type_name': tt.name, 'color': tt.color} ORDER BY t.id) AS tickets
  FROM tickets t JOIN ticket_types tt ON tt.id = t.ticket_type_id
  GROUP BY t.booking_id
)
SELECT b.id AS booking_id, b.booking_ref, b.user_id, b.status, b.total_amount, b.discount_amount,
       e.title AS event_title, e.start_datetime, e.venue_name, e.venue_city, e.banner_url,
       COALESCE(tk.tickets, []) AS tickets
FROM bookings b JOIN app_events e ON e.id = b.event_id
LEFT JOIN tk ON tk.booking_id = b.id
