SELECT t.id AS ticket_id, t.user_id, t.ticket_code, t.status, tt.name AS ticket_type_name, tt.color,
       e.title AS event_title, e.start_datetime, e.venue_name, e.venue_city, e.banner_url
FROM tickets t
JOIN ticket_types tt ON tt.id = t.ticket_type_id
JOIN app_events e ON e.id = t.event_id
