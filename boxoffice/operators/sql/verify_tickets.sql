WITH codes AS (
  SELECT DISTINCT regexp_replace(ticket_code, '^\s+|\s+$', '', 'g') AS code FROM ticket_scans
), m AS (
  SELECT lower(t.ticket_code) AS k, arg_min(t.status, t.id) AS status, arg_min(t.attendee_name, t.id) AS attendee_name,
         arg_min(tt.name, t.id) AS ticket_type_name, arg_min(e.title, t.id) AS event_title
  FROM tickets t JOIN ticket_types tt ON tt.id = t.ticket_type_id JOIN app_events e ON e.id = t.event_id
  GROUP BY 1
)
SELECT c.code, COALESCE(m.status = 'active', FALSE) AS valid,
       CASE WHEN m.k IS NULL THEN 'not_found' END AS reason,
       m.status, m.attendee_name, m.ticket_type_name, m.event_title
FROM codes c LEFT JOIN m ON m.k = lower(c.code)
