WITH queue AS (
  SELECT w.ticket_type_id, w.event_id, w.user_id, w.joined_at, w.id,
         ROW_NUMBER() OVER (PARTITION BY w.ticket_type_id, w.user_id
                            ORDER BY w.joined_at NULLS LAST, w.id) AS nth
  FROM waitlist w JOIN ticket_types k ON k.id = w.ticket_type_id AND k.event_id = w.event_id
  WHERE COALESCE(k.sold_quantity, 0) >= k.total_quantity
)
SELECT ticket_type_id, event_id, user_id, joined_at,
       ROW_NUMBER() OVER (PARTITION BY ticket_type_id ORDER BY joined_at NULLS LAST, id) AS position
FROM queue WHERE nth = 1
