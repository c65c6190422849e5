WITH tiers AS (
  SELECT event_id, MIN(price) AS min_price, SUM(total_quantity)::BIGINT AS total_capacity,
         SUM(sold_quantity)::BIGINT AS total_sold
  FROM ticket_types WHERE is_active GROUP BY event_id
), rv AS (
  SELECT event_id, ROUND(SUM(rating)::DECIMAL(38, 10) / COUNT(*), 4)::DECIMAL(14, 4) AS avg_rating,
         COUNT(*) AS total_reviews
  FROM reviews WHERE is_approved GROUP BY event_id
)
SELECT e.id, e.slug, e.title, e.category, e.format, e.status, e.start_datetime, e.created_at,
       e.is_featured, e.venue_city, e.organizer_id, u.full_name AS organizer_name,
       u.organization_name, u.organization_logo, tiers.min_price, tiers.total_capacity,
       tiers.total_sold, rv.avg_rating, COALESCE(rv.total_reviews, 0) AS total_reviews
FROM app_events e
JOIN app_users u ON u.id = e.organizer_id
LEFT JOIN tiers ON tiers.event_id = e.id
LEFT JOIN rv ON rv.event_id = e.id
