WITH s AS (
  SELECT event_id, COUNT(*) AS n, SUM(total_amount) AS r FROM bookings WHERE status IN ('confirmed', 'completed') GROUP BY event_id
), ranked AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY COALESCE(s.n, 0) DESC, e.id) AS INTEGER) AS rank,
         e.id AS event_id, e.title, COALESCE(s.n, 0) AS bookings, s.r AS revenue
  FROM app_events e LEFT JOIN s ON s.event_id = e.id
)
SELECT * FROM ranked WHERE rank <= 5
