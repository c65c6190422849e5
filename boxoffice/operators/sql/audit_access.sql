WITH s AS (
  SELECT DISTINCT scan_id, actor_id, regexp_replace(ticket_code, '^\s+|\s+$', '', 'g') AS code FROM ticket_scans
), t AS (
  SELECT lower(ticket_code) AS k, arg_min(event_id, id) AS event_id FROM tickets GROUP BY 1
)
SELECT s.scan_id, s.actor_id,
       CASE WHEN t.k IS NULL OR e.id IS NULL THEN 'not_found'
            WHEN u.role = 'admin' OR (u.role = 'organizer' AND e.organizer_id = s.actor_id) THEN 'ok'
            ELSE 'forbidden' END AS label
FROM s
LEFT JOIN t ON t.k = lower(s.code)
LEFT JOIN app_events e ON e.id = t.event_id
LEFT JOIN app_users u ON u.id = s.actor_id
