WITH b AS (
  SELECT DISTINCT user_id, event_id FROM bookings
  WHERE status IN ('confirmed', 'completed') AND event_id IN (SELECT id FROM app_events)
), p AS (
  SELECT x.event_id, y.event_id AS other_event_id, COUNT(*) AS shared_users
  FROM b x JOIN b y ON x.user_id = y.user_id AND x.event_id <> y.event_id
  WHERE y.event_id IN (SELECT id FROM app_events WHERE status = 'published') GROUP BY 1, 2
), r AS (
  SELECT event_id, CAST(ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY shared_users DESC, other_event_id) AS INTEGER) AS rank,
         other_event_id, shared_users FROM p
)
SELECT * FROM r WHERE rank <= 5
