SELECT t.ticket_code, t.event_id, e.title AS event_title, e.start_datetime,
       COALESCE(e.venue_name, 'null') || ', ' || COALESCE(e.venue_city, '') AS venue_line,
       upper(tt.name) AS tier_label, t.attendee_name,
       json_object('ticket_code', t.ticket_code, 'event_id', t.event_id)::VARCHAR AS qr_payload
FROM tickets t
JOIN ticket_types tt ON tt.id = t.ticket_type_id
JOIN app_events e ON e.id = t.event_id
