WITH l AS (
  SELECT booking_id, SUM(quantity) AS q, SUM(subtotal) AS g,
         bool_and(COALESCE(subtotal = unit_price * quantity, FALSE)) AS lines_ok
  FROM booking_items GROUP BY 1
), tk AS (
  SELECT booking_id, COUNT(*) AS n FROM tickets GROUP BY 1
), j AS (
  SELECT b.id AS booking_id, COALESCE(l.q, 0) AS line_quantity, COALESCE(tk.n, 0) AS ticket_count,
         COALESCE(l.g, 0) AS gross,
         GREATEST(COALESCE(l.g, 0) - COALESCE(b.discount_amount, 0), 0) AS expected_total,
         b.total_amount, COALESCE(l.lines_ok, TRUE) AS lines_ok
  FROM bookings b LEFT JOIN l ON l.booking_id = b.id LEFT JOIN tk ON tk.booking_id = b.id
)
SELECT booking_id, line_quantity, ticket_count, gross, expected_total,
       line_quantity = ticket_count AND COALESCE(expected_total = total_amount, FALSE) AND lines_ok AS consistent
FROM j
