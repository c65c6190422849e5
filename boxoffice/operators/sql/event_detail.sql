WITH rv AS (
  SELECT event_id, ROUND(SUM(rating)::DECIMAL(38, 10) / COUNT(*), 4)::DECIMAL(14, 4) AS avg_rating,
         COUNT(*) AS n
  FROM reviews WHERE is_approved GROUP BY event_id
), tiers AS (
  SELECT event_id,
         list({'id': id, 'name': name, 'price': price,
               'available_quantity': CAST(total_quantity - sold_quantity AS INTEGER),
               'perks': CASE WHEN perks IS NULL OR perks = '' THEN NULL
                             WHEN json_valid(perks) AND json_type(perks) = 'ARRAY' THEN json_extract_string(perks, '$[*]')
                             ELSE [] END} ORDER BY id) AS ticket_types
  FROM ticket_types WHERE is_active GROUP BY event_id
), recent AS (
  SELECT event_id, list({'id': id, 'rating': rating, 'title': title, 'user_name': user_name} ORDER BY rn) AS recent_reviews
  FROM (
    SELECT r.event_id, r.id, r.rating, r.title, u.full_name AS user_name,
           ROW_NUMBER() OVER (PARTITION BY r.event_id ORDER BY r.created_at DESC, r.id DESC) AS rn
    FROM reviews r JOIN app_users u ON u.id = r.user_id WHERE r.is_approved
  ) WHERE rn <= 5 GROUP BY event_id
)
SELECT e.id AS event_id, e.slug, e.title, u.full_name AS organizer_name, u.bio AS organizer_bio,
       rv.avg_rating, COALESCE(rv.n, 0) AS total_reviews, COALESCE(tiers.ticket_types, []) AS ticket_types,
       COALESCE(recent.recent_reviews, []) AS recent_reviews, FALSE AS is_saved, FALSE AS is_booked
FROM app_events e JOIN app_users u ON u.id = e.organizer_id
LEFT JOIN rv ON rv.event_id = e.id LEFT JOIN tiers ON tiers.event_id = e.id
LEFT JOIN recent ON recent.event_id = e.id
