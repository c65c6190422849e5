WITH staff AS (SELECT id AS organizer_id FROM app_users WHERE role IN ('organizer', 'admin')),
s AS (SELECT event_id, COUNT(*) AS n, SUM(total_amount) AS r FROM bookings WHERE status IN ('confirmed', 'completed') GROUP BY event_id),
tk AS (
  SELECT event_id, COUNT(*) FILTER (WHERE status = 'used') AS used,
         COUNT(*) FILTER (WHERE status <> 'cancelled') AS held,
         COUNT(*) FILTER (WHERE status IN ('active', 'used')) AS attendees
  FROM tickets GROUP BY event_id
),
rv AS (
  SELECT event_id, ROUND(SUM(rating)::DECIMAL(38, 10) / COUNT(*), 4)::DECIMAL(14, 4) AS avg_rating
  FROM reviews WHERE is_approved GROUP BY event_id
),
perf AS (
  SELECT e.organizer_id, e.id AS event_id, e.title, COALESCE(s.n, 0) AS bookings, s.r AS revenue,
         COALESCE(tk.used, 0) AS attended_count, COALESCE(tk.held, 0) AS total_tickets, rv.avg_rating,
         CASE WHEN COALESCE(tk.held, 0) = 0 THEN 0.0
              ELSE ROUND(tk.used::DECIMAL(38, 10) * 100 / tk.held, 1) END::DECIMAL(5, 1) AS attendance_rate,
         COALESCE(tk.attendees, 0) AS attendees
  FROM app_events e LEFT JOIN s ON s.event_id = e.id LEFT JOIN tk ON tk.event_id = e.id
  LEFT JOIN rv ON rv.event_id = e.id
),
daily AS (
  SELECT e.organizer_id, CAST(b.created_at AT TIME ZONE 'UTC' AS DATE) AS date, COUNT(*) AS count,
         SUM(b.total_amount) AS revenue
  FROM bookings b JOIN app_events e ON e.id = b.event_id
  WHERE b.status IN ('confirmed', 'completed') AND b.created_at >= TIMESTAMPTZ '2026-09-01 00:00:00+00'
  GROUP BY 1, 2
),
brk AS (
  SELECT e.organizer_id, MIN(tt.name) AS name, COUNT(*) AS count
  FROM tickets t JOIN ticket_types tt ON tt.id = t.ticket_type_id JOIN app_events e ON e.id = tt.event_id
  WHERE t.status <> 'cancelled' GROUP BY e.organizer_id, lower(tt.name)
)
SELECT st.organizer_id,
       (SELECT COUNT(*) FROM app_events e WHERE e.organizer_id = st.organizer_id) AS total_events,
       COALESCE((SELECT SUM(bookings) FROM perf p WHERE p.organizer_id = st.organizer_id), 0) AS total_bookings,
       COALESCE((SELECT SUM(revenue) FROM perf p WHERE p.organizer_id = st.organizer_id), 0) AS total_revenue,
       COALESCE((SELECT SUM(attendees) FROM perf p WHERE p.organizer_id = st.organizer_id), 0) AS total_attendees,
       COALESCE((SELECT list({'event_id': event_id, 'title': title, 'bookings': bookings, 'revenue': revenue,
                               'attended_count': attended_count, 'total_tickets': total_tickets,
                               'avg_rating': avg_rating, 'attendance_rate': attendance_rate} ORDER BY event_id)
                 FROM perf p WHERE p.organizer_id = st.organizer_id), []) AS event_performance,
       COALESCE((SELECT list({'date': date, 'count': count, 'revenue': revenue} ORDER BY date)
                 FROM daily d WHERE d.organizer_id = st.organizer_id), []) AS daily_sales,
       COALESCE((SELECT list({'name': name, 'count': count} ORDER BY name)
                 FROM brk WHERE brk.organizer_id = st.organizer_id), []) AS ticket_breakdown
FROM staff st
