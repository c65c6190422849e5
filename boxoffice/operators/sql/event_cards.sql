WITH tiers AS (
  SELECT event_id, MIN(price) AS min_price FROM ticket_types WHERE is_active GROUP BY event_id
), rv AS (
  SELECT event_id, ROUND(SUM(rating)::DECIMAL(38, 10) / COUNT(*), 4)::DECIMAL(14, 4) AS avg_rating,
         COUNT(*) AS n
  FROM reviews WHERE is_approved GROUP BY event_id
), c AS (
  SELECT e.*, tiers.min_price, rv.avg_rating, COALESCE(rv.n, 0) AS total_reviews,
         CAST(epoch(e.start_datetime) - epoch(TIMESTAMPTZ '2026-10-01 00:00:00+00') AS BIGINT) AS left_s
  FROM app_events e JOIN app_users u ON u.id = e.organizer_id
  LEFT JOIN tiers ON tiers.event_id = e.id LEFT JOIN rv ON rv.event_id = e.id
)
SELECT id,
       CASE WHEN min_price IS NULL THEN 'Free' ELSE 'from ₹' || CAST(min_price AS VARCHAR) END AS price_label,
       CASE WHEN venue_name IS NOT NULL AND venue_name <> '' THEN venue_name || ', ' ELSE '' END
         || CASE WHEN venue_city IS NOT NULL AND venue_city <> '' THEN venue_city ELSE 'Online' END AS venue_label,
       strftime(start_datetime AT TIME ZONE 'UTC', '%a, %b %-d • %-I:%M %p') AS date_label,
       CASE WHEN total_reviews = 0 THEN 'New'
            ELSE CAST(ROUND(avg_rating, 1)::DECIMAL(14, 1) AS VARCHAR) || ' (' || CAST(total_reviews AS VARCHAR) || ')' END
         AS rating_label,
       CASE WHEN left_s < 0 THEN 'Event Started / Complete'
            ELSE CAST(left_s // 86400 AS VARCHAR) || 'd ' || CAST((left_s % 86400) // 3600 AS VARCHAR) || 'h '
                 || CAST((left_s % 3600) // 60 AS VARCHAR) || 'm ' || CAST(left_s % 60 AS VARCHAR) || 's' END AS countdown
FROM c
