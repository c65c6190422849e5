WITH counted AS (SELECT * FROM bookings WHERE status IN ('confirmed', 'completed')),
s AS (SELECT event_id, COUNT(*) AS n, SUM(total_amount) AS r FROM counted GROUP BY event_id),
top AS (
  SELECT * FROM (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY COALESCE(s.n, 0) DESC, e.id) AS INTEGER) AS rank,
           e.id AS event_id, e.title, COALESCE(s.n, 0) AS bookings, s.r AS revenue
    FROM app_events e LEFT JOIN s ON s.event_id = e.id) WHERE rank <= 5
),
daily AS (
  SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date, COUNT(*) AS count, SUM(total_amount) AS revenue
  FROM counted WHERE created_at >= TIMESTAMPTZ '2026-09-01 00:00:00+00' GROUP BY 1
),
months AS (
  SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, SUM(total_amount) AS revenue
  FROM counted WHERE created_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00' GROUP BY 1
)
SELECT
  COALESCE((SELECT list({'role': role, 'count': n} ORDER BY role NULLS FIRST)
            FROM (SELECT role, COUNT(*) AS n FROM app_users GROUP BY role)), []) AS total_users,
  COALESCE((SELECT list({'status': status, 'count': n} ORDER BY status NULLS FIRST)
            FROM (SELECT status, COUNT(*) AS n FROM app_events GROUP BY status)), []) AS total_events,
  (SELECT COUNT(*) FROM counted) AS total_bookings,
  (SELECT COALESCE(SUM(total_amount), 0) FROM counted) AS total_revenue,
  COALESCE((SELECT list({'date': date, 'count': count, 'revenue': revenue} ORDER BY date) FROM daily), []) AS daily_sales,
  COALESCE((SELECT list({'rank': rank, 'event_id': event_id, 'title': title, 'bookings': bookings,
                          'revenue': revenue} ORDER BY rank) FROM top), []) AS top_events,
  COALESCE((SELECT list({'category': category, 'count': n} ORDER BY category NULLS FIRST)
            FROM (SELECT category, COUNT(*) AS n FROM app_events GROUP BY category)), []) AS category_stats,
  COALESCE((SELECT list({'month': month, 'revenue': revenue} ORDER BY month) FROM months), []) AS monthly_revenue
