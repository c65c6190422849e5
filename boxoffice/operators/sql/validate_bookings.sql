WITH r AS (SELECT DISTINCT ON (request_id) * FROM booking_requests),
lines AS (
  SELECT r.request_id, r.event_id, g.i AS pos, r.items[g.i] AS item
  FROM r, generate_series(1, COALESCE(len(r.items), 0)) AS g(i)
),
tier_sums AS (
  SELECT request_id, item.ticket_type_id AS tid, SUM(COALESCE(item.quantity, 0)) AS q FROM lines GROUP BY 1, 2
),
line_reasons AS (
  SELECT l.request_id, l.pos,
         CASE WHEN tt.id IS NULL OR NOT COALESCE(tt.is_active, FALSE) OR tt.event_id IS DISTINCT FROM l.event_id
                THEN 'invalid_ticket_type'
              WHEN l.item.quantity IS NULL OR l.item.quantity < 1 THEN 'invalid_quantity'
              WHEN s.q > tt.max_per_booking THEN 'over_limit' END AS reason
  FROM lines l
  LEFT JOIN ticket_types tt ON tt.id = l.item.ticket_type_id
  LEFT JOIN tier_sums s ON s.request_id = l.request_id AND s.tid IS NOT DISTINCT FROM l.item.ticket_type_id
),
first_fail AS (
  SELECT request_id, arg_min(reason, pos) AS reason FROM line_reasons WHERE reason IS NOT NULL GROUP BY 1
),
decided AS (
  SELECT r.request_id,
         CASE WHEN u.id IS NULL THEN 'unknown_user'
              WHEN COALESCE(u.is_banned, FALSE) THEN 'banned'
              WHEN e.id IS NULL OR e.status IS DISTINCT FROM 'published' THEN 'event_unavailable'
              WHEN e.registration_deadline < r.requested_at THEN 'registration_closed'
              WHEN COALESCE(len(r.items), 0) = 0 THEN 'empty_cart'
              WHEN f.reason IS NOT NULL THEN f.reason
              WHEN COALESCE(len(r.attendees), 0)
                   <> COALESCE(list_sum(list_transform(r.items, lambda x: COALESCE(x.quantity, 0))), 0)
                THEN 'attendee_mismatch'
              WHEN COALESCE(len(list_filter(r.attendees, lambda a: a IS NULL OR a.name IS NULL OR a.email IS NULL)), 0) > 0
                THEN 'invalid_attendee'
              WHEN r.payment_method IS NOT NULL AND r.payment_method NOT IN ('card', 'upi', 'wallet', 'free')
                THEN 'invalid_payment_method' END AS reason
  FROM r
  LEFT JOIN app_users u ON u.id = r.actor_id
  LEFT JOIN app_events e ON e.id = r.event_id
  LEFT JOIN first_fail f ON f.request_id = r.request_id
)
SELECT request_id, reason IS NULL AS valid, reason FROM decided
