WITH u AS (SELECT id AS user_id FROM app_users WHERE is_banned),
e AS (SELECT organizer_id AS user_id, id AS event_id FROM app_events WHERE organizer_id IN (SELECT user_id FROM u)),
k AS (SELECT e.user_id, t.id AS tier FROM ticket_types t JOIN e USING (event_id)),
f AS (SELECT user_id, event_id FROM bookings UNION ALL SELECT user_id, event_id FROM tickets UNION ALL SELECT user_id, event_id FROM waitlist),
blocked AS (
  SELECT user_id FROM f UNION SELECT created_by FROM coupons
  UNION SELECT e.user_id FROM e WHERE event_id IN (SELECT event_id FROM f)
  UNION SELECT k.user_id FROM k WHERE tier IN (SELECT ticket_type_id FROM tickets UNION SELECT ticket_type_id FROM booking_items)
), ok AS (SELECT user_id FROM u WHERE user_id NOT IN (SELECT user_id FROM blocked WHERE user_id IS NOT NULL)),
g AS (
  SELECT user_id, 'e' AS what FROM e UNION ALL SELECT user_id, 't' FROM k
  UNION ALL SELECT e.user_id, 'c' FROM coupons c JOIN e USING (event_id)
  UNION ALL SELECT user_id, 'r' FROM (
    SELECT user_id, id FROM reviews UNION SELECT e.user_id, r.id FROM reviews r JOIN e USING (event_id))
  UNION ALL SELECT user_id, 's' FROM (
    SELECT user_id, id FROM saved_events UNION SELECT e.user_id, s.id FROM saved_events s JOIN e USING (event_id))
  UNION ALL SELECT user_id, 'n' FROM notifications
)
SELECT u.user_id, CASE WHEN ANY_VALUE(ok.user_id) IS NULL THEN 'in_use' ELSE 'ok' END AS outcome,
       COUNT(*) FILTER (what = 'e') AS events_removed, COUNT(*) FILTER (what = 't') AS tiers_removed,
       COUNT(*) FILTER (what = 'c') AS coupons_removed, COUNT(*) FILTER (what = 'r') AS reviews_removed,
       COUNT(*) FILTER (what = 's') AS saved_removed, COUNT(*) FILTER (what = 'n') AS notifications_removed
FROM u LEFT JOIN ok USING (user_id) LEFT JOIN g ON g.user_id = ok.user_id GROUP BY u.user_id
