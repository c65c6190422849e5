SELECT r.id AS review_id, r.event_id, r.user_id, r.rating, r.title, r.comment, r.created_at,
       u.full_name AS user_name, u.avatar_url
FROM reviews r JOIN app_users u ON u.id = r.user_id
WHERE r.is_approved
