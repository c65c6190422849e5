WITH open AS (
  SELECT t.id AS ticket_type_id, t.event_id, CAST(t.total_quantity - COALESCE(t.sold_quantity, 0) AS BIGINT) AS free_seats
  FROM ticket_types t JOIN app_events e ON e.id = t.event_id
  WHERE t.is_active AND e.status = 'published' AND t.total_quantity - COALESCE(t.sold_quantity, 0) > 0
    AND (e.registration_deadline IS NULL OR e.registration_deadline >= TIMESTAMPTZ '2026-10-01 00:00:00+00')
), q AS (
  SELECT w.*, ROW_NUMBER() OVER (PARTITION BY ticket_type_id, user_id ORDER BY joined_at NULLS LAST, id) AS n,
         BOOL_OR(COALESCE(notified, FALSE)) OVER (PARTITION BY ticket_type_id, user_id) AS told, o.free_seats
  FROM waitlist w JOIN open o USING (ticket_type_id, event_id)
), p AS (
  SELECT ticket_type_id, event_id, user_id,
         ROW_NUMBER() OVER (PARTITION BY ticket_type_id ORDER BY joined_at NULLS LAST, id) AS position, free_seats
  FROM q WHERE n = 1 AND NOT told
)
SELECT * FROM p WHERE position <= free_seats
