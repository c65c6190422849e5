WITH f AS (
  SELECT r.event_id, r.id AS review_id, r.rating, u.full_name AS user_name,
         ROW_NUMBER() OVER (PARTITION BY r.event_id ORDER BY r.created_at DESC, r.id DESC) AS rn
  FROM reviews r JOIN app_users u ON u.id = r.user_id
  WHERE r.is_approved
)
SELECT event_id, review_id, CAST(rn AS INTEGER) AS rank, rating, user_name FROM f WHERE rn <= 5
