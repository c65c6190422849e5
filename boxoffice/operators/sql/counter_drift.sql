WITH held AS (
  SELECT ticket_type_id, COUNT(*) AS n FROM tickets WHERE status <> 'cancelled' GROUP BY 1
)
SELECT tt.id AS ticket_type_id, tt.event_id, tt.sold_quantity, COALESCE(h.n, 0) AS held,
       tt.sold_quantity - COALESCE(h.n, 0) AS drift, COALESCE(h.n, 0) > tt.total_quantity AS oversold
FROM ticket_types tt LEFT JOIN held h ON h.ticket_type_id = tt.id
WHERE tt.sold_quantity IS DISTINCT FROM COALESCE(h.n, 0)
