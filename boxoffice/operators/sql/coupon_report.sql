SELECT c.id AS coupon_id, c.code, COUNT(b.id) AS uses,
       COUNT(b.id) FILTER (b.status IN ('confirmed', 'completed')) AS counted,
       CAST(COALESCE(SUM(b.total_amount) FILTER (b.status IN ('confirmed', 'completed')), 0) AS DECIMAL(20, 2)) AS revenue,
       CAST(COALESCE(SUM(b.discount_amount) FILTER (b.status IN ('confirmed', 'completed')), 0) AS DECIMAL(20, 2)) AS discount,
       CAST(COALESCE(ANY_VALUE(c.used_count), 0) - COUNT(b.id) AS BIGINT) AS drift
FROM coupons c LEFT JOIN bookings b ON lower(b.coupon_code) = lower(c.code) AND b.discount_amount > 0
  AND (c.event_id IS NULL OR c.event_id = b.event_id)
GROUP BY c.id, c.code
