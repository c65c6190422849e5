WITH g AS (SELECT id, MIN(id) OVER (PARTITION BY lower(email)) AS user_id FROM app_users),
m AS (SELECT id, user_id FROM g WHERE id <> user_id),
passed AS (
  SELECT m.user_id, 'e' AS what FROM app_events x JOIN m ON m.id = x.organizer_id
  UNION ALL SELECT m.user_id, 'c' FROM coupons x JOIN m ON m.id = x.created_by
  UNION ALL SELECT m.user_id, 'b' FROM bookings x JOIN m ON m.id = x.user_id
  UNION ALL SELECT m.user_id, 't' FROM tickets x JOIN m ON m.id = x.user_id
  UNION ALL SELECT m.user_id, 'n' FROM notifications x JOIN m ON m.id = x.user_id
), p AS (
  SELECT user_id, COUNT(*) FILTER (what = 'e') AS e, COUNT(*) FILTER (what = 'c') AS c, COUNT(*) FILTER (what = 'b') AS b,
         COUNT(*) FILTER (what = 't') AS t, COUNT(*) FILTER (what = 'n') AS n
  FROM passed GROUP BY user_id
),
r AS (SELECT g.user_id, COUNT(*) - COUNT(DISTINCT event_id) AS n FROM reviews x JOIN g ON g.id = x.user_id GROUP BY g.user_id),
s AS (SELECT g.user_id, COUNT(*) - COUNT(DISTINCT event_id) AS n FROM saved_events x JOIN g ON g.id = x.user_id GROUP BY g.user_id),
w AS (
  SELECT g.user_id, COUNT(*) - COUNT(DISTINCT (event_id, ticket_type_id)) AS n
  FROM waitlist x JOIN g ON g.id = x.user_id GROUP BY g.user_id
)
SELECT a.user_id, a.merged_ids, COALESCE(p.e, 0) AS events, COALESCE(p.c, 0) AS coupons, COALESCE(p.b, 0) AS bookings,
       COALESCE(p.t, 0) AS tickets, COALESCE(p.n, 0) AS notifications, COALESCE(r.n, 0) AS reviews_dropped,
       COALESCE(s.n, 0) AS saved_dropped, COALESCE(w.n, 0) AS waitlist_dropped
FROM (SELECT user_id, LIST(id ORDER BY id) AS merged_ids FROM m GROUP BY user_id) a
LEFT JOIN p USING (user_id) LEFT JOIN r USING (user_id) LEFT JOIN s USING (user_id) LEFT JOIN w USING (user_id)
