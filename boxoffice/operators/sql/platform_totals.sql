SELECT COUNT(*) AS total_bookings, COALESCE(SUM(total_amount), 0) AS total_revenue
FROM bookings WHERE status IN ('confirmed', 'completed')
