WITH r AS (SELECT DISTINCT request_id, actor_id FROM booking_requests)
SELECT r.request_id, r.actor_id,
       CASE WHEN u.id IS NULL THEN 'unknown_user' WHEN u.is_banned THEN 'banned' ELSE 'ok' END AS label
FROM r LEFT JOIN app_users u ON u.id = r.actor_id
