WITH s AS (
  SELECT event_id, COUNT(*) AS n, SUM(total_amount) AS r FROM bookings WHERE status IN ('confirmed', 'completed') GROUP BY event_id
), tk AS (
  SELECT event_id, COUNT(*) FILTER (WHERE status = 'used') AS used,
         COUNT(*) FILTER (WHERE status <> 'cancelled') AS held
  FROM tickets GROUP BY event_id
), rv AS (
  SELECT event_id, ROUND(SUM(rating)::DECIMAL(38, 10) / COUNT(*), 4)::DECIMAL(14, 4) AS avg_rating
  FROM reviews WHERE is_approved GROUP BY event_id
)
SELECT e.organizer_id, e.id AS event_id, e.title, COALESCE(s.n, 0) AS bookings, s.r AS revenue,
       COALESCE(tk.used, 0) AS attended_count, COALESCE(tk.held, 0) AS total_tickets, rv.avg_rating,
       CASE WHEN COALESCE(tk.held, 0) = 0 THEN 0.0
            ELSE ROUND(tk.used::DECIMAL(38, 10) * 100 / tk.held, 1) END::DECIMAL(5, 1) AS attendance_rate
FROM app_events e
LEFT JOIN s ON s.event_id = e.id
LEFT JOIN tk ON tk.event_id = e.id
LEFT JOIN rv ON rv.event_id = e.id
