SELECT e.organizer_id, MIN(tt.name) AS name, COUNT(*) AS count
FROM tickets t
JOIN ticket_types tt ON tt.id = t.ticket_type_id
JOIN app_events e ON e.id = tt.event_id
WHERE t.status <> 'cancelled'
GROUP BY e.organizer_id, lower(tt.name)
