WITH asked AS (
  SELECT DISTINCT scan_id, actor_id, UPPER(TRIM(ticket_code, E' \t\n\r')) AS code FROM ticket_scans
), found AS (
  SELECT UPPER(TRIM(k.ticket_code, E' \t\n\r')) AS code, k.id, k.user_id, k.status, k.attendee_name, k.seat_number,
         y.name, e.title, e.start_datetime, e.venue_name,
         ROW_NUMBER() OVER (PARTITION BY UPPER(TRIM(k.ticket_code, E' \t\n\r')) ORDER BY k.id) AS nth
  FROM tickets k JOIN ticket_types y ON y.id = k.ticket_type_id JOIN app_events e ON e.id = k.event_id
), decided AS (
  SELECT a.scan_id, f.*,
         CASE WHEN u.id IS NULL OR COALESCE(u.is_banned, FALSE) THEN 'forbidden'
              WHEN f.id IS NULL THEN 'not_found'
              WHEN f.user_id = u.id OR u.role IN ('organizer', 'admin') THEN 'ok'
              ELSE 'forbidden' END AS outcome
  FROM asked a LEFT JOIN found f ON f.code = a.code AND f.nth = 1 LEFT JOIN app_users u ON u.id = a.actor_id
)
SELECT scan_id, outcome, CASE WHEN outcome = 'ok' THEN id END AS ticket_id,
       CASE WHEN outcome = 'ok' THEN status END AS status,
       CASE WHEN outcome = 'ok' THEN attendee_name END AS attendee_name,
       CASE WHEN outcome = 'ok' THEN seat_number END AS seat_number,
       CASE WHEN outcome = 'ok' THEN name END AS ticket_type_name,
       CASE WHEN outcome = 'ok' THEN title END AS event_title,
       CASE WHEN outcome = 'ok' THEN start_datetime END AS start_datetime,
       CASE WHEN outcome = 'ok' THEN venue_name END AS venue_name
FROM decided
