WITH RECURSIVE checked AS (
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
),
r AS (SELECT DISTINCT ON (request_id) * FROM booking_requests),
valid AS (SELECT r.* FROM r JOIN checked c ON c.request_id = r.request_id WHERE c.valid),
need AS (
  SELECT v.request_id, v.seq, v.event_id, it.ticket_type_id AS tier, SUM(it.quantity) AS q
  FROM valid v, unnest(v.items) AS u(it) GROUP BY 1, 2, 3, 4
),
reqs AS (
  SELECT request_id, seq, event_id, list({'tier': tier, 'q': q}) AS lines,
         ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY seq) AS rn
  FROM need GROUP BY 1, 2, 3
),
stock AS (
  SELECT event_id, list({'tier': id, 'left': total_quantity - COALESCE(sold_quantity, 0)}) AS tiers
  FROM ticket_types GROUP BY event_id
),
walk AS (
  SELECT s.event_id, 0::BIGINT AS rn, s.tiers AS state, NULL::BIGINT AS request_id, NULL::VARCHAR AS outcome
  FROM stock s WHERE s.event_id IN (SELECT event_id FROM reqs)
  UNION ALL
  SELECT w.event_id, q.rn,
         CASE WHEN fits THEN list_transform(w.state, lambda t: {'tier': t.tier,
           'left': t.left - COALESCE(list_sum(list_transform(list_filter(q.lines, lambda l: l.tier = t.tier),
                                                              lambda l: l.q)), 0)})
         ELSE w.state END,
         q.request_id, CASE WHEN fits THEN 'ok' ELSE 'sold_out' END
  FROM walk w JOIN reqs q ON q.event_id = w.event_id AND q.rn = w.rn + 1,
  LATERAL (SELECT list_bool_and(list_transform(q.lines, lambda l:
            l.q <= COALESCE(list_first(list_transform(list_filter(w.state, lambda t: t.tier = l.tier),
                                                      lambda t: t.left)), -1))) AS fits)
),
allocation AS (SELECT request_id, outcome FROM walk WHERE request_id IS NOT NULL),
accepted AS (SELECT v.* FROM valid v JOIN allocation a ON a.request_id = v.request_id WHERE a.outcome = 'ok'),
lines AS (
  SELECT a.request_id, CAST(g.i - 1 AS INTEGER) AS pos, a.items[g.i].ticket_type_id AS ticket_type_id,
         a.items[g.i].quantity AS quantity, tt.price AS unit_price, tt.price * a.items[g.i].quantity AS subtotal
  FROM accepted a, generate_series(1, len(a.items)) AS g(i)
  JOIN ticket_types tt ON tt.id = a.items[g.i].ticket_type_id
),
gross AS (SELECT request_id, SUM(subtotal) AS gross FROM lines GROUP BY 1),
coupon_by_code AS (
  SELECT lower(code) AS k, arg_min(id, id) AS coupon_id, arg_min(event_id, id) AS c_event,
         arg_min(discount_type, id) AS dtype, arg_min(discount_value, id) AS dvalue, arg_min(max_uses, id) AS max_uses,
         arg_min(used_count, id) AS used_count, arg_min(min_booking_amount, id) AS min_amount,
         arg_min(is_active, id) AS c_active
  FROM coupons GROUP BY 1
),
eligible AS (
  SELECT a.request_id, a.seq, c.*, g.gross,
         ROW_NUMBER() OVER (PARTITION BY c.coupon_id ORDER BY a.seq) AS k_th
  FROM accepted a JOIN gross g ON g.request_id = a.request_id
  JOIN coupon_by_code c ON c.k = lower(a.coupon_code)
  WHERE COALESCE(c.c_active, FALSE) AND (c.c_event IS NULL OR c.c_event = a.event_id)
    AND g.gross >= COALESCE(c.min_amount, 0)
),
applied AS (
  SELECT request_id, coupon_id, gross,
         CASE WHEN dtype = 'percent' THEN gross * dvalue / 100 ELSE dvalue END AS raw
  FROM eligible WHERE COALESCE(used_count, 0) + k_th <= max_uses
),
discounts AS (
  SELECT g.request_id, ap.coupon_id,
         COALESCE(ROUND(ap.raw, 2), 0)::DECIMAL(10, 2) AS discount_amount,
         CASE WHEN ap.request_id IS NULL THEN g.gross ELSE ROUND(GREATEST(g.gross - ap.raw, 0), 2) END::DECIMAL(10, 2)
           AS total_amount
  FROM gross g LEFT JOIN applied ap ON ap.request_id = g.request_id
),
deltas AS (
  SELECT 'ticket_type' AS kind, ticket_type_id AS id, SUM(quantity) AS delta FROM lines GROUP BY 2
  UNION ALL
  SELECT 'coupon', coupon_id, COUNT(*) FROM discounts WHERE coupon_id IS NOT NULL GROUP BY 2
)
SELECT d.kind, d.id,
       CAST(COALESCE(CASE WHEN d.kind = 'ticket_type' THEN tt.sold_quantity ELSE c.used_count END, 0) AS INTEGER) AS old_value,
       CAST(COALESCE(CASE WHEN d.kind = 'ticket_type' THEN tt.sold_quantity ELSE c.used_count END, 0) + d.delta AS INTEGER)
         AS new_value
FROM deltas d
LEFT JOIN ticket_types tt ON d.kind = 'ticket_type' AND tt.id = d.id
LEFT JOIN coupons c ON d.kind = 'coupon' AND c.id = d.id
WHERE d.delta <> 0
