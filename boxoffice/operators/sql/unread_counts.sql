WITH n AS (SELECT DISTINCT * FROM notifications),
c AS (SELECT user_id, COUNT(*) AS k FROM n WHERE is_read = FALSE GROUP BY user_id)
SELECT u.id AS user_id, COALESCE(c.k, 0) AS unread,
       CASE WHEN COALESCE(c.k, 0) = 0 THEN NULL WHEN c.k > 9 THEN '9+' ELSE CAST(c.k AS VARCHAR) END AS badge
FROM app_users u LEFT JOIN c ON c.user_id = u.id
