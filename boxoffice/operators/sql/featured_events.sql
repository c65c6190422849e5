WITH c AS (
  SELECT e.id, e.title, e.start_datetime, u.full_name AS organizer_name
  FROM app_events e JOIN app_users u ON u.id = e.organizer_id
  WHERE e.is_featured AND e.status = 'published'
    AND e.start_datetime > TIMESTAMPTZ '2026-10-01 00:00:00+00'
  ORDER BY e.start_datetime, e.id LIMIT 6
)
SELECT c.id, c.title, c.start_datetime, c.organizer_name,
       (SELECT MIN(price) FROM ticket_types tt WHERE tt.event_id = c.id AND tt.is_active) AS min_price,
       CAST(ROW_NUMBER() OVER (ORDER BY c.start_datetime, c.id) AS INTEGER) AS pos
FROM c
